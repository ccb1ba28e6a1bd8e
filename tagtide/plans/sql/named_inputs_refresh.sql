WITH <<loaded_posts>>,
filled AS (
    SELECT file_id, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS month
    FROM export_files WHERE content <> ''
),
runs (run, unmet) AS (
    SELECT 1, (count(*) = 0)::BIGINT FROM filled
    UNION ALL
    SELECT 2, (count(*) FILTER (month IN ('2021-01', '2021-03')) = 0)::BIGINT
        + (count(*) FILTER (month = '2021-03') = 0)::BIGINT FROM filled
    UNION ALL
    SELECT 3, count(*) FROM export_files WHERE coalesce(content, '') = ''
    UNION ALL
    SELECT 4, 1
),
taken AS (
    SELECT run, file_id
    FROM runs JOIN filled ON run IN (1, 3) OR run = 2 AND month IN ('2021-01', '2021-03')
),
outcomes AS (
    SELECT run, if(unmet = 0 AND count(file_id) > 0, 'SUCCESS', 'FAILED') AS status,
        count(file_id) AS files, unmet
    FROM runs LEFT JOIN taken USING (run) GROUP BY run, unmet
),
-- After each run, the files of the last run that succeeded.
held AS (
    SELECT standing.run, file_id
    FROM (
        SELECT run, max(if(status = 'SUCCESS', run, NULL)) OVER (ORDER BY run) AS source FROM outcomes
    ) standing JOIN taken ON taken.run = standing.source
)
SELECT *,
    (SELECT count(*) FROM posts JOIN held USING (file_id) WHERE held.run = o.run) AS table_rows,
    (SELECT count(*) FROM mentions JOIN held USING (file_id) WHERE held.run = o.run) AS mentions,
    least(50, (
        SELECT count(DISTINCT hashtag) FROM mentions JOIN held USING (file_id) WHERE held.run = o.run
    )) AS documents
FROM outcomes o
