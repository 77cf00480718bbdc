SELECT * REPLACE (trim(product, ' ') AS product, trim(purchase_address, ' ') AS purchase_address)
FROM staged_orders
