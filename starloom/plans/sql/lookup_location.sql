SELECT order_id, order_date, purchase_address, location_id
FROM {order_parts} JOIN {named_streets} USING (address_key)
