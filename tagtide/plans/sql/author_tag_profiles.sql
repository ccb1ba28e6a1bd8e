WITH <<tweet_tags>>,
activity AS (
    SELECT user_name, count(*) AS tweet_rows, count(DISTINCT tweet_day)::INTEGER AS active_days
    FROM tagged WHERE user_name IS NOT NULL GROUP BY user_name
),
usage AS (
    SELECT user_name, sum(n)::BIGINT AS mention_count, count(*) AS tag_count,
        array_to_string(list(hashtag ORDER BY n DESC, hashtag)[1:3], ',') AS top_tags
    FROM (SELECT user_name, hashtag, count(*) AS n FROM mentions GROUP BY ALL) GROUP BY user_name
),
rhythm AS (
    SELECT user_name, median(gap) / 1e6 AS median_gap_seconds
    FROM (
        SELECT user_name, micros - lag(micros) OVER (PARTITION BY user_name ORDER BY micros) AS gap
        FROM (SELECT DISTINCT user_name, epoch_us(date) AS micros FROM tweets)
    ) GROUP BY user_name
)
SELECT user_name, tweet_rows, coalesce(mention_count, 0) AS mentions,
    coalesce(tag_count, 0) AS tags, top_tags, active_days, median_gap_seconds
FROM activity LEFT JOIN usage USING (user_name) LEFT JOIN rhythm USING (user_name)
