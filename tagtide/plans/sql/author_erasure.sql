WITH <<tweet_tags>>,
listed_names AS (SELECT user_name FROM account_labels WHERE is_automated AND user_name IS NOT NULL),
remaining AS (
    SELECT row_no FROM tagged
    WHERE (user_name IN (FROM listed_names)) IS NOT TRUE
        AND (nullif(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1), '') IN (FROM listed_names))
            IS NOT TRUE
),
recounted AS (
    SELECT hashtag, count(*) AS old_count, count(*) FILTER (row_no IN (FROM remaining)) AS count
    FROM mentions GROUP BY hashtag
)
SELECT *, count > 0 AND row_number() OVER (ORDER BY count DESC, hashtag) <= 50 AS published,
    (SELECT count(*) FROM remaining) AS table_rows
FROM recounted
