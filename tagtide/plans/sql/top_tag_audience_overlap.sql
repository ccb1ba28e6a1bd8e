WITH <<tweet_tags>>,
leaders AS (
    SELECT hashtag, list(DISTINCT user_name) AS audience FROM row_tags WHERE user_name IS NOT NULL
    GROUP BY hashtag ORDER BY count(DISTINCT user_name) DESC, hashtag LIMIT 50
)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b,
    len(list_intersect(a.audience, b.audience)) AS shared_authors,
    shared_authors / len(list_distinct(a.audience || b.audience)) AS overlap
FROM leaders a JOIN leaders b ON a.hashtag < b.hashtag
