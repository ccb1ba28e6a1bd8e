WITH <<loaded_posts>>
SELECT CAST(date AS DATE) AS tweet_day, count(*) AS tweet_rows, count(DISTINCT id) AS ids,
    count(DISTINCT file_id) AS files, coalesce(sum(favorites), 0)::BIGINT AS favorites
FROM posts GROUP BY tweet_day
