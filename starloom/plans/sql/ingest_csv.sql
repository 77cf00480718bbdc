WITH files AS (
    SELECT file_id, regexp_extract_all(csv_text || chr(10), '(?:"[^"]*"|[^"\n])*\n') AS lines
    FROM inbox_files
), listed AS (
    SELECT file_id,
           [regexp_replace(line, '\r?\n$', ',') FOR line IN lines
               IF NOT regexp_full_match(line, '\r?\n')][2:] AS records
    FROM files
), cut AS (
    SELECT file_id, generate_subscripts(records, 1) AS record_no,
           regexp_extract_all(unnest(records), '((?:"[^"]*"|[^",])*),', 1) AS raw
    FROM listed
), unquoted AS (
    SELECT file_id, record_no,
           CASE WHEN len(raw) = 6
                THEN [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), nullif(f, ''))
                    FOR f IN raw]
           END AS field
    FROM cut
)
SELECT file_id, record_no, field[1] AS order_id, field[2] AS product, field[3] AS quantity_ordered,
       field[4] AS price_each, field[5] AS order_date, field[6] AS purchase_address,
       field IS NULL AS is_malformed
FROM unquoted
