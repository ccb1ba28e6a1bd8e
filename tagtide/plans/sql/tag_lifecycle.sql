WITH <<tweet_tags>>,
daily AS (
    SELECT hashtag, tweet_day, count(*) AS n, min(date) AS earliest, max(date) AS latest,
        tweet_day - (row_number() OVER (PARTITION BY hashtag ORDER BY tweet_day))::INTEGER AS island
    FROM mentions WHERE date IS NOT NULL GROUP BY hashtag, tweet_day
)
SELECT hashtag, min(earliest) AS first_seen, max(latest) AS last_seen,
    count(*)::INTEGER AS active_days, first(tweet_day ORDER BY n DESC, tweet_day) AS peak_day,
    max(n) AS peak_count, max(streak)::INTEGER AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY hashtag, island) AS streak FROM daily)
GROUP BY hashtag
