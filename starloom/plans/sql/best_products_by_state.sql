SELECT location_node AS state_id, time_node AS quarter_id,
       (row_number() OVER (PARTITION BY location_node, time_node
                           ORDER BY sum(total_sales) DESC, product_id))::INT AS sales_rank,
       product_id, sum(quantity_ordered)::BIGINT AS units,
       sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
FROM {facts_under_nodes}
WHERE is_nearest_time AND is_nearest_location
  AND time_node_level = 2 AND location_node_level = 3 AND total_sales IS NOT NULL
GROUP BY location_node, time_node, product_id
QUALIFY sales_rank <= 5
