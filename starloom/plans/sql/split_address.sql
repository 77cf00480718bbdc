SELECT order_id, purchase_address, street, city, state, zip_code FROM {order_parts}
