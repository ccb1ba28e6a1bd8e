SELECT file_id, file_name, received_at, strlen(content) AS size_bytes,
    first_value(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id) AS first_file_id
FROM export_files WHERE content <> '' QUALIFY file_id <> first_file_id
