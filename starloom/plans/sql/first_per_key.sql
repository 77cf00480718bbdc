SELECT * FROM pending_facts
QUALIFY row_number() OVER (PARTITION BY order_id, product_id, location_id, time_id
                           ORDER BY quantity_ordered DESC, total_sales DESC NULLS LAST) = 1
