WITH <<loaded_posts>>
SELECT hashtag, count, TIMESTAMP '2021-04-12 06:00:00' AS timestamp, position <= 50 AS published
FROM ranked
