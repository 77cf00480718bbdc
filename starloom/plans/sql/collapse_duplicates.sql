SELECT min(src_seq) AS src_seq, order_id, product, quantity_ordered, c.price_each, order_date,
       purchase_address, count(*) AS copies
FROM landing_rows JOIN {canonical_prices} c USING (src_seq)
GROUP BY ALL
