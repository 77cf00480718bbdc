SELECT * EXCLUDE (purchase_address, piece, name_key, time_id, is_placeable, address_key)
         REPLACE (trim(product, ' ') AS product)
FROM {order_parts}
