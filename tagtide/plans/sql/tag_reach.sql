WITH <<tweet_tags>>,
accounts AS (
    SELECT user_name, coalesce(max(user_followers), 0) AS followers,
        bool_or(user_verified) AS verified
    FROM tweets GROUP BY user_name
)
SELECT hashtag, count(*) AS authors, count(*) FILTER (verified) AS verified_authors,
    sum(followers)::BIGINT AS reach
FROM (SELECT DISTINCT hashtag, user_name FROM row_tags) JOIN accounts USING (user_name)
GROUP BY hashtag
