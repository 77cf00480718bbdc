SELECT order_id, order_date, purchase_address,
       hour(order_date)::INT AS order_hour, minute(order_date)::INT AS order_minute,
       string_split(trim(purchase_address, ' '), ' ')[1] AS house_number,
       coalesce(string_split(trim(purchase_address, ' '), ' ')[2], '') AS street_word
FROM staged_orders
