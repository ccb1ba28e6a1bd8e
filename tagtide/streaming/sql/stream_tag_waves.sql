WITH posts AS (
    SELECT DISTINCT * FROM tweet_feed WHERE epoch_us(fetched_at) - epoch_us(date) <= 86400000000
),
<<tagged>>,
marked AS (
    SELECT hashtag, date,
        epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY hashtag ORDER BY date)) AS gap
    FROM row_tags
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY hashtag ORDER BY date) AS wave
    FROM marked
)
SELECT hashtag, min(date) AS wave_start, max(date) AS wave_end, count(*) AS deliveries
FROM numbered GROUP BY hashtag, wave
