-- The exports cut into records and unquoted fields. The header is record 0.
split_records AS MATERIALIZED (
    SELECT file_id, place - 1 AS record_no,
        list_transform(
            regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS cells
    FROM (
        SELECT file_id, unnest(found) AS record, generate_subscripts(found, 1) AS place
        FROM (
            SELECT file_id, regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS found
            FROM export_files
        )
    )
),
declared (position, name, kind) AS (
    VALUES (1, 'id', 'text'), (2, 'user_name', 'text'), (3, 'user_location', 'text'),
        (4, 'user_description', 'text'), (5, 'user_created', 'time'),
        (6, 'user_followers', 'integer'), (7, 'user_friends', 'integer'),
        (8, 'user_favourites', 'integer'), (9, 'user_verified', 'boolean'), (10, 'date', 'time'),
        (11, 'text', 'text'), (12, 'hashtags', 'text'), (13, 'source', 'text'),
        (14, 'retweets', 'integer'), (15, 'favorites', 'integer'), (16, 'is_retweet', 'boolean')
),
bad_values AS (
    SELECT file_id, record_no,
        arg_min(name, position) AS column_name, arg_min(cell, position) AS raw_value
    FROM (
        SELECT file_id, record_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
        FROM split_records
    ) JOIN declared USING (position)
    WHERE cell <> '' AND NOT CASE kind
        WHEN 'integer' THEN regexp_full_match(cell, '-?[0-9]+')
            AND TRY_CAST(cell AS BIGINT) IS NOT NULL
        WHEN 'boolean' THEN cell IN ('True', 'False')
        WHEN 'time' THEN length(cell) = 19
            AND CAST(TRY_CAST(cell AS TIMESTAMP) AS VARCHAR) IS NOT DISTINCT FROM cell
        ELSE true END
    GROUP BY file_id, record_no
),
records AS MATERIALIZED (
    SELECT *, len(cells) > 16 OR column_name IS NOT NULL AS is_bad
    FROM split_records LEFT JOIN bad_values USING (file_id, record_no)
    WHERE record_no > 0
)
