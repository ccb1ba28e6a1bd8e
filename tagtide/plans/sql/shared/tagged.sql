-- Each row of `posts` with a number, its mentions by origin, and its distinct tags.
tagged AS MATERIALIZED (
    SELECT *, list_distinct(listed || written) AS tags
    FROM (
        SELECT *,
            row_number() OVER () AS row_no,
            CAST(make_timestamp(epoch_us(date)) AS DATE) AS tweet_day,
            list_filter(
                regexp_extract_all(
                    lower(replace(coalesce(hashtags, ''), 'İ', 'i')), '''([a-z0-9_]+)''', 1),
                lambda tag: length(tag) > 1) AS listed,
            list_filter(
                regexp_extract_all(
                    lower(replace(coalesce(text, ''), 'İ', 'i')), '#([a-z0-9_]+)', 1),
                lambda tag: length(tag) > 1) AS written
        FROM posts
    )
),
mentions AS (
    SELECT *, 'list' AS origin, generate_subscripts(listed, 1) AS ordinal, unnest(listed) AS hashtag
    FROM tagged
    UNION ALL
    SELECT *, 'text', generate_subscripts(written, 1), unnest(written) FROM tagged
),
row_tags AS (SELECT *, unnest(tags) AS hashtag FROM tagged),
counts AS (SELECT hashtag, count(*) AS count FROM mentions GROUP BY hashtag),
ranked AS (SELECT *, row_number() OVER (ORDER BY count DESC, hashtag) AS position FROM counts)
