-- Each state's sales and units in each month.
SELECT location_node AS state_id, time_node AS month_id,
       make_date(time_node[3:6]::INT, time_node[-2:]::INT, 1) AS first_day,
       coalesce(sum(total_sales), 0)::DECIMAL(31, 2) AS total_sales_sum,
       sum(quantity_ordered)::BIGINT AS units
FROM {facts_under_nodes}
WHERE is_nearest_time AND is_nearest_location
  AND time_node_level = 1 AND location_node_level = 3
GROUP BY location_node, time_node
