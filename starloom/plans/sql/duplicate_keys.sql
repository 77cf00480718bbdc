SELECT order_id, count(*) AS row_count,
       count(DISTINCT [product, quantity_ordered, price_each, order_date, purchase_address])
           AS distinct_rows,
       count(DISTINCT upload_no) AS uploads, min(src_seq) AS first_src_seq,
       CASE WHEN distinct_rows = 1 THEN 'copies'
            WHEN distinct_rows = row_count THEN 'shared_id'
            ELSE 'mixed' END AS kind
FROM landing_rows
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
