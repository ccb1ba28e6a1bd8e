-- Every two different tags that share a row, in both directions.
links AS MATERIALIZED (
    SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS together
    FROM row_tags a JOIN row_tags b ON a.row_no = b.row_no AND a.hashtag <> b.hashtag
    GROUP BY ALL
),
tag_rows AS (SELECT hashtag, count(*) AS n FROM row_tags GROUP BY hashtag)
