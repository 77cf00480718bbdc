-- The facts that loading the staged orders appends. A new street's id is open, so it is null here.
WITH merged AS {merge_product_versions},
valued AS (WITH stored_products AS (FROM merged) SELECT * FROM {valued_orders} WHERE is_placeable),
sales AS (
    SELECT order_id, product_id, location_id, address_key, time_id, quantity_ordered, total_sales
    FROM valued LEFT JOIN {named_streets} USING (address_key)
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id, address_key, time_id
                               ORDER BY quantity_ordered DESC, total_sales DESC NULLS LAST) = 1
)
SELECT * FROM sales s
WHERE NOT EXISTS (
    SELECT 1 FROM stored_facts f
    WHERE f.order_id IS NOT DISTINCT FROM s.order_id AND f.product_id = s.product_id
      AND f.location_id = s.location_id AND f.time_id = s.time_id
      AND f.quantity_ordered = s.quantity_ordered AND f.total_sales IS NOT DISTINCT
          FROM s.total_sales)
