SELECT src_seq, upload_no, c.order_id, product, c.quantity_ordered, c.price_each, c.order_date,
       purchase_address
FROM landing_rows JOIN {cast_columns} c USING (src_seq)
WHERE upload_no = (SELECT max(upload_no) FROM landing_rows)
