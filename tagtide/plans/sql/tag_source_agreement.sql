WITH <<tweet_tags>>,
per_row AS (
    SELECT hashtag, count(*) FILTER (origin = 'list') AS in_list,
        count(*) FILTER (origin = 'text') AS in_text
    FROM mentions GROUP BY row_no, hashtag
)
SELECT hashtag, sum(in_list)::BIGINT AS list_mentions, sum(in_text)::BIGINT AS text_mentions,
    count(*) FILTER (in_list > 0 AND in_text > 0) AS rows_both,
    count(*) FILTER (in_text = 0) AS rows_list_only, count(*) FILTER (in_list = 0) AS rows_text_only
FROM per_row GROUP BY hashtag
