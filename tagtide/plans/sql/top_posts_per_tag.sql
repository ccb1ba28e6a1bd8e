WITH <<original_posts>>
SELECT hashtag, id,
    (row_number() OVER (PARTITION BY hashtag ORDER BY retweets + favorites DESC, id))::INTEGER
        AS position,
    retweets + favorites AS engagement
FROM original_posts QUALIFY position <= 3
