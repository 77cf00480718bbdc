SELECT DISTINCT order_id, product, quantity_ordered, price_each, order_date, purchase_address,
       count(*) OVER (PARTITION BY numbers, product, purchase_address) AS copies,
       if(copies > 1, 'T', 'F') AS is_repeated,
       if(count(*) OVER (PARTITION BY numbers, trim(product, ' '), street, city, state,
           zip_code) > 1,
          'T', 'F') AS is_repeated_normalized
FROM (SELECT *, struct_pack(order_id, quantity_ordered, price_each, order_date) AS numbers
    FROM {order_parts})
