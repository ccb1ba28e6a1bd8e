WITH <<csv_records>>
SELECT file_id, record_no, len(cells)::INTEGER AS fields, nullif(cells[1], '') AS id,
    if(len(cells) > 16, 'extra_fields', 'bad_value') AS reason,
    if(len(cells) > 16, NULL, column_name) AS column_name,
    if(len(cells) > 16, NULL, raw_value) AS raw_value
FROM records WHERE is_bad
