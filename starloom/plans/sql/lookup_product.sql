SELECT order_id, product, order_date, product_id, product_name
FROM {order_parts} JOIN {named_products} USING (name_key)
