SELECT src_seq,
       CASE WHEN reason IS NOT NULL THEN 'invalid'
            WHEN quantity_ordered_ok AND price_each_ok AND count(*)
                OVER (PARTITION BY l.order_id) = 1
            THEN 'cleaned'
            ELSE 'for_cleaning' END AS route,
       reason
FROM landing_rows l JOIN {stream_validate_rows} USING (src_seq) JOIN {check_formats} USING (src_seq)
