WITH <<tweet_tags>>,
<<tag_links>>
SELECT tag_a, tag_b, together, a.n AS rows_a, b.n AS rows_b,
    together * (SELECT count(DISTINCT row_no) FROM row_tags) / (a.n * b.n) AS lift
FROM links JOIN tag_rows a ON a.hashtag = tag_a JOIN tag_rows b ON b.hashtag = tag_b
WHERE tag_a < tag_b AND together >= 2
