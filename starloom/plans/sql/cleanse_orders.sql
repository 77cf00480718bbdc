WITH survivors AS (
    SELECT v.* EXCLUDE (reason),
           copies = 1 AND count(*) OVER (PARTITION BY d.order_id, copies = 1) > 1 AS rekeyed
    FROM {collapse_duplicates} d JOIN {stream_validate_rows} v USING (src_seq)
    WHERE reason IS NULL
)
SELECT src_seq,
       CASE WHEN rekeyed
            THEN coalesce(max(order_id) FILTER (NOT rekeyed) OVER (), 0)
                 + row_number() OVER (PARTITION BY rekeyed ORDER BY src_seq)
            ELSE order_id END AS order_id,
       product, quantity_ordered, price_each, order_date, purchase_address,
       survivors.order_id AS source_order_id, rekeyed
FROM survivors
