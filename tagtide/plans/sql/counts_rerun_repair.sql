WITH latest AS (
    SELECT hashtag, max(count) AS count, timestamp FROM earlier_counts
    WHERE timestamp = (SELECT max(timestamp) FROM earlier_counts) GROUP BY hashtag, timestamp
),
stored AS (
    SELECT hashtag, count(*) AS stored_rows, sum(count)::BIGINT AS stored_total
    FROM earlier_counts GROUP BY hashtag
)
SELECT * FROM latest JOIN stored USING (hashtag)
