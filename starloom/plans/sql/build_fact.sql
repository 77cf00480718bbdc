WITH stored_products AS {product_dimension}, stored_locations AS {location_dimension}
SELECT order_id, product_id, location_id, time_id, quantity_ordered, total_sales
FROM {valued_orders} JOIN {named_streets} USING (address_key)
WHERE is_placeable
