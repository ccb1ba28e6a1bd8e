WITH <<tweet_tags>>,
per_author AS (
    SELECT hashtag, user_name, count(*) AS n FROM mentions WHERE user_name IS NOT NULL GROUP BY ALL
)
SELECT hashtag, sum(n)::BIGINT AS count, count(*) AS authors,
    first(user_name ORDER BY n DESC, user_name) AS top_author,
    (sum(n) - max(n))::BIGINT AS count_without_top, sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM per_author GROUP BY hashtag
