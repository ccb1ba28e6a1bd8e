<<csv_records>>,
-- The typed records of the files without a bad one.
posts AS (
    SELECT file_id, c[1] AS id, c[2] AS user_name, c[3] AS user_location,
        c[4] AS user_description, TRY_CAST(c[5] AS TIMESTAMP) AS user_created,
        TRY_CAST(c[6] AS BIGINT) AS user_followers, TRY_CAST(c[7] AS BIGINT) AS user_friends,
        TRY_CAST(c[8] AS BIGINT) AS user_favourites, c[9] = 'True' AS user_verified,
        TRY_CAST(c[10] AS TIMESTAMP) AS date, c[11] AS text, c[12] AS hashtags, c[13] AS source,
        TRY_CAST(c[14] AS BIGINT) AS retweets, TRY_CAST(c[15] AS BIGINT) AS favorites,
        c[16] = 'True' AS is_retweet
    FROM (SELECT file_id, list_transform(cells, lambda cell: nullif(cell, '')) AS c FROM records)
    WHERE file_id NOT IN (SELECT file_id FROM records WHERE is_bad)
),
<<tagged>>
