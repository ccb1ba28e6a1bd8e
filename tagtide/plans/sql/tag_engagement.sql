WITH <<original_posts>>
SELECT hashtag, count(*) AS posts, sum(retweets)::BIGINT AS retweets,
    sum(favorites)::BIGINT AS favorites, median(favorites) AS median_favorites
FROM original_posts GROUP BY hashtag
