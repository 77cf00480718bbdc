SELECT product_id, time_node AS month_id, location_node AS state_id, count(*) AS fact_rows,
       sum(quantity_ordered)::BIGINT AS units, count(DISTINCT order_id) AS order_count,
       sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
FROM {facts_under_nodes}
WHERE is_nearest_time AND is_nearest_location
  AND time_node_level = 1 AND location_node_level = 3
GROUP BY CUBE (1, 2, 3)
HAVING count(*) > 0
