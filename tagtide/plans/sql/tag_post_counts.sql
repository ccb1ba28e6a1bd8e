WITH <<tweet_tags>>,
per_tag AS (
    SELECT hashtag, count(DISTINCT id) + count(DISTINCT row_no) FILTER (id IS NULL) AS posts,
        count(*) AS mentions
    FROM mentions GROUP BY hashtag
)
SELECT *, mentions / posts AS inflation FROM per_tag
