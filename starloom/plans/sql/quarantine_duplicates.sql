SELECT * EXCLUDE (copies), 'duplicate' AS reason, copies
FROM {collapse_duplicates}
WHERE copies > 1 AND src_seq IN (SELECT src_seq FROM {stream_validate_rows} WHERE reason IS NULL)
