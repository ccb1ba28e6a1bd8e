WITH <<csv_records>>,
files AS (
    SELECT coalesce(content, '') = '' AS unusable,
        (SELECT count(*) FROM records r WHERE r.file_id = f.file_id) AS records,
        file_id IN (SELECT file_id FROM records WHERE is_bad) AS faulty
    FROM export_files f
),
attempts AS (
    SELECT attempt, count(records) AS files, coalesce(sum(records), 0)::BIGINT AS records,
        CASE WHEN bool_or(unusable) THEN 'validate' WHEN bool_or(faulty) THEN 'load' END
            AS failed_step
    FROM (VALUES (1), (2), (3)) numbers(attempt)
    LEFT JOIN files ON (attempt < 2 OR NOT unusable) AND (attempt < 3 OR NOT faulty)
    GROUP BY attempt
)
SELECT attempt, if(failed_step IS NULL, 'SUCCESS', 'FAILED') AS status, failed_step, files,
    if(failed_step IS NULL, records, (SELECT count(*) FROM tweets)) AS table_rows
FROM attempts
