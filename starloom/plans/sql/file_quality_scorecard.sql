SELECT upload_no, file_name, count(*) AS row_count,
       count(*) FILTER (src_seq IN (SELECT src_seq FROM {reject_incomplete})) AS incomplete_rows,
       count(*) FILTER (list_count([order_id, product, quantity_ordered, price_each, order_date,
                                    purchase_address]) = 0) AS empty_rows,
       count(*) FILTER (src_seq IN (SELECT src_seq FROM {reject_header_rows})) AS header_rows,
       count(*) FILTER (NOT regexp_full_match(quantity_ordered, '[1-9][0-9]*'))
           AS odd_quantity_rows,
       count(*) FILTER (NOT regexp_full_match(price_each, '[0-9]+\.[0-9]{2}')) AS odd_price_rows,
       count(*) FILTER (regexp_matches(product, '^ | $')
                        OR regexp_matches(purchase_address, '^ | $')) AS padded_rows
FROM landing_rows
GROUP BY upload_no, file_name
