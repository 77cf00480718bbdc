WITH assessed AS (
    SELECT c.*, trim(l.product, ' ') AS product, trim(l.purchase_address, ' ') AS purchase_address,
           CASE WHEN src_seq IN (SELECT src_seq FROM {reject_incomplete}) THEN 'incomplete'
                WHEN src_seq IN (SELECT src_seq FROM {reject_header_rows}) THEN 'header'
                WHEN bad_cast THEN 'bad_cast' END AS reason
    FROM {cast_columns} c JOIN landing_rows l USING (src_seq)
)
SELECT src_seq, reason, order_id, product, quantity_ordered, price_each, order_date,
       purchase_address
FROM assessed WHERE reason IS NULL
UNION ALL BY NAME
SELECT src_seq, reason FROM assessed WHERE reason IS NOT NULL
