WITH posts AS (SELECT DISTINCT * FROM tweet_feed),
<<tagged>>,
hourly AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, hashtag,
        count(*) AS count
    FROM mentions GROUP BY ALL
)
SELECT this.*, coalesce(before.count, 0) AS previous_count
FROM hourly this LEFT JOIN hourly before
    ON before.hashtag = this.hashtag AND before.hour_start = this.hour_start - INTERVAL 1 HOUR
WHERE this.count >= 6 AND this.count >= 3 * coalesce(before.count, 0)
