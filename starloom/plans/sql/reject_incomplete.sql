SELECT * FROM landing_rows
WHERE (order_id || product || quantity_ordered || price_each || order_date || purchase_address)
      IS NULL
