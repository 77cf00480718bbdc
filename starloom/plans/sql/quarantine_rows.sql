SELECT l.* EXCLUDE (upload_no, file_name), reason, 1::BIGINT AS copies
FROM landing_rows l JOIN {stream_validate_rows} USING (src_seq)
WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM {quarantine_duplicates}
