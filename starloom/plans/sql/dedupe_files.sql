SELECT file_id, upload_no, file_name, file_size,
       CASE WHEN file_id = first(file_id) OVER same THEN 'load'
            WHEN upload_no = first(upload_no) OVER same THEN 'repeated'
            ELSE 'already_loaded' END AS status,
       first(file_id) OVER same AS first_file_id
FROM inbox_files
WINDOW same AS (PARTITION BY file_name, file_size ORDER BY upload_no, file_id)
