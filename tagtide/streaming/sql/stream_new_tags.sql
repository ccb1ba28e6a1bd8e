WITH posts AS (SELECT * FROM tweet_feed UNION ALL BY NAME SELECT * FROM tweets),
<<tagged>>
SELECT hashtag, date AS first_seen, id, user_name FROM row_tags
WHERE date IS NOT NULL AND hashtag NOT IN (SELECT hashtag FROM row_tags WHERE delivery_id IS NULL)
QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY date, delivery_id) = 1
