WITH posts AS (SELECT * FROM tweet_feed),
<<tagged>>
SELECT hashtag, count(*) AS count, max(fetched_at) AS last_fetched_at FROM mentions GROUP BY hashtag
