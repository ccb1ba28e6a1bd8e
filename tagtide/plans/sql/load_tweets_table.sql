WITH <<loaded_posts>>
SELECT * EXCLUDE (file_id), CAST(date AS DATE) AS tweet_day FROM posts
