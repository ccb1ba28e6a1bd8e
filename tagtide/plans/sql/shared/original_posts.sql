posts AS (SELECT * FROM tweets WHERE id IS NOT NULL AND is_retweet IS NOT TRUE),
<<tagged>>,
original_posts AS (
    SELECT id, hashtag, retweets, favorites
    FROM (SELECT DISTINCT id, hashtag FROM row_tags)
    JOIN (
        SELECT id, max(coalesce(retweets, 0)) AS retweets, max(coalesce(favorites, 0)) AS favorites
        FROM posts GROUP BY id
    ) USING (id)
)
