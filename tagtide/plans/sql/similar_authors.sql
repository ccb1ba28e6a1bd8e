WITH <<tweet_tags>>,
uses AS (
    SELECT *, count(*) OVER (PARTITION BY user_name) AS size
    FROM (SELECT DISTINCT user_name, hashtag FROM row_tags) QUALIFY size >= 8
)
SELECT a.user_name AS author_a, b.user_name AS author_b, count(*) AS shared_tags,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses a JOIN uses b ON a.hashtag = b.hashtag AND a.user_name < b.user_name
GROUP BY author_a, author_b, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
