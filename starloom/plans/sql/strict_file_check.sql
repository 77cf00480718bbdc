WITH landing_rows AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS src_seq, * FROM {ingest_csv}
), faults AS (
    SELECT file_id, record_no,
           CASE WHEN is_malformed THEN 'malformed'
                WHEN greatest(length(order_id), length(product), length(quantity_ordered),
                              length(price_each), length(order_date),
                              length(purchase_address)) > 255
                THEN 'too_long'
                WHEN reason = 'bad_cast' THEN reason END AS fault
    FROM landing_rows JOIN {route_rows} USING (src_seq)
)
SELECT file_id, count(record_no) AS records, count(fault) AS faulty_records,
       min(record_no) FILTER (fault IS NOT NULL) AS first_record_no,
       arg_min(fault, record_no) FILTER (fault IS NOT NULL) AS first_fault,
       count(fault) = 0 AS is_loadable
FROM inbox_files LEFT JOIN faults USING (file_id)
GROUP BY file_id
