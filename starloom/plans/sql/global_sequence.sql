SELECT src_seq,
       row_number() OVER (ORDER BY src_seq) AS arrival_no,
       row_number() OVER (ORDER BY product NULLS FIRST, src_seq) AS product_order_no
FROM landing_rows
