WITH <<fetches>>,
delays AS (
    SELECT CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_day,
        floor((epoch_us(fetched_at) - epoch_us(date)) / 1e6)::BIGINT AS delay
    FROM first_fetches WHERE date IS NOT NULL
),
placed AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY fetch_day ORDER BY delay)
        >= 95 * count(*) OVER (PARTITION BY fetch_day) AS covers
    FROM delays
)
SELECT fetch_day, count(*) AS posts, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
    min(delay) FILTER (covers) AS p95_delay, max(delay) AS max_delay
FROM placed GROUP BY fetch_day
