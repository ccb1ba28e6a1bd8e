WITH <<tweet_tags>>,
span AS (SELECT min(tweet_day) AS first_day, max(tweet_day) AS last_day FROM tagged),
calendar AS (
    SELECT hashtag,
        unnest((SELECT generate_series(first_day, last_day, INTERVAL 1 DAY) FROM span))::DATE
            AS tweet_day
    FROM ranked WHERE position <= 50
),
series AS (
    SELECT hashtag, tweet_day, count(row_no) AS count
    FROM calendar LEFT JOIN mentions USING (hashtag, tweet_day) GROUP BY hashtag, tweet_day
)
SELECT *, (sum(count) OVER by_day)::BIGINT AS running_total,
    avg(count) OVER (by_day ROWS 6 PRECEDING) AS mean_7d
FROM series WINDOW by_day AS (PARTITION BY hashtag ORDER BY tweet_day)
