WITH <<tweet_tags>>,
<<tag_links>>,
scored AS (
    SELECT tag_a AS hashtag, tag_b AS related, together,
        together / (a.n + b.n - together) AS similarity
    FROM links JOIN tag_rows a ON a.hashtag = tag_a JOIN tag_rows b ON b.hashtag = tag_b
    WHERE together >= 2
)
SELECT hashtag, related,
    (row_number() OVER (PARTITION BY hashtag ORDER BY similarity DESC, related))::INTEGER
        AS position,
    together, similarity
FROM scored QUALIFY position <= 5
