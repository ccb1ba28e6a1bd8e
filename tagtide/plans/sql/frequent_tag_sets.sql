WITH RECURSIVE <<tweet_tags>>,
population AS (SELECT count(DISTINCT row_no) AS n FROM row_tags),
common AS (
    SELECT row_no, hashtag FROM row_tags
    QUALIFY count(*) OVER (PARTITION BY hashtag) >= greatest(5, (SELECT n / 1000 FROM population))
),
subsets AS (
    SELECT row_no, hashtag AS tag_set, hashtag AS last_tag, 1 AS set_size FROM common
    UNION ALL
    SELECT row_no, tag_set || ',' || hashtag, hashtag, set_size + 1
    FROM subsets JOIN common USING (row_no) WHERE hashtag > last_tag AND set_size < 4
)
SELECT tag_set, set_size, count(*) AS tweet_rows, count(*) / (SELECT n FROM population) AS support
FROM subsets WHERE set_size > 1 GROUP BY tag_set, set_size
HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT n FROM population)
