WITH lines AS (
    SELECT upload_no, order_id AS id_text, min(src_seq) AS src_seq, count(*) AS copies
    FROM landing_rows JOIN {canonical_prices} c USING (src_seq)
    GROUP BY upload_no, order_id, product, quantity_ordered, c.price_each, order_date,
    purchase_address
), survivors AS (
    SELECT src_seq, upload_no, order_id AS source_order_id,
           copies = 1 AND count(*) OVER (PARTITION BY upload_no, id_text, copies = 1) > 1 AS rekeyed
    FROM lines JOIN {stream_validate_rows} USING (src_seq)
    WHERE reason IS NULL
), cleaned AS (
    SELECT *, if(rekeyed,
                 coalesce(max(source_order_id) FILTER (NOT rekeyed) OVER (PARTITION BY upload_no),
                     0)
                     + row_number() OVER (PARTITION BY upload_no, rekeyed ORDER BY src_seq),
                 source_order_id) AS order_id
    FROM survivors
)
SELECT a.src_seq, a.upload_no, a.source_order_id, a.order_id,
       count(b.src_seq) AS clashing_rows, min(b.upload_no) AS first_clash_upload
FROM cleaned a LEFT JOIN cleaned b ON a.order_id = b.order_id AND a.upload_no != b.upload_no
WHERE a.rekeyed
GROUP BY ALL
