WITH posts AS (SELECT * FROM tweet_feed WHERE id IS NOT NULL),
<<tagged>>
SELECT hashtag, count(DISTINCT id)::INTEGER AS count FROM row_tags
GROUP BY hashtag ORDER BY count DESC, hashtag LIMIT 50
