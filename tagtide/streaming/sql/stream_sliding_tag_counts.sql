WITH posts AS (
    SELECT DISTINCT * FROM tweet_feed WHERE epoch_us(fetched_at) - epoch_us(date) <= 3600000000
),
<<tagged>>,
windowed AS (
    SELECT hashtag, time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(date)))
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM mentions
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, hashtag, count(*) AS count
FROM windowed GROUP BY window_start, hashtag
