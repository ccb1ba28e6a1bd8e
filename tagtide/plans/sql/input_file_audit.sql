WITH <<csv_records>>,
tallies AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (len(cells) < 16) AS short,
        count(*) FILTER (is_bad) AS bad
    FROM records GROUP BY file_id
)
SELECT file_id, file_name,
    CASE WHEN content IS NULL THEN 'missing' WHEN content = '' THEN 'empty' ELSE 'ok' END AS status,
    strlen(content) AS size_bytes, coalesce(n, 0) AS records, coalesce(short, 0) AS short_records,
    coalesce(bad, 0) AS bad_records
FROM export_files LEFT JOIN tallies USING (file_id)
