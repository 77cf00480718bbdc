-- The well-formed records of the files that count, as landing rows.
SELECT row_number() OVER (ORDER BY file_id, record_no) AS src_seq, upload_no, file_name,
       r.* EXCLUDE (file_id, record_no, is_malformed)
FROM {ingest_csv} r JOIN {dedupe_files} USING (file_id)
WHERE status = 'load' AND NOT is_malformed
