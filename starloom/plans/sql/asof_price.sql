SELECT order_id, product_id, order_date, quantity_ordered, price_each, product_key, list_price,
       total_sales
FROM {valued_orders}
WHERE product_id IS NOT NULL
