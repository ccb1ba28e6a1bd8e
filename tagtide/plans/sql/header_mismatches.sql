WITH <<csv_records>>,
header_cells AS (
    SELECT file_id, position, cells[position] AS found
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(cells), 16))) AS position
        FROM split_records WHERE record_no = 0
    )
)
SELECT file_id, position::INTEGER AS position, name AS expected, found,
    CASE WHEN found IS NULL THEN 'missing' WHEN name IS NULL THEN 'extra'
        WHEN found IN (SELECT name FROM declared) THEN 'moved' ELSE 'unknown' END AS problem
FROM header_cells LEFT JOIN declared USING (position)
WHERE found IS DISTINCT FROM name
