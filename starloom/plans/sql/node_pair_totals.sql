SELECT time_node AS time_id, location_node AS location_id, time_node_level AS time_level,
       location_node_level AS location_level, count(*) AS fact_rows,
       sum(quantity_ordered)::BIGINT AS units, sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
FROM {facts_under_nodes}
WHERE time_node_level > 0 AND location_node_level > 0
GROUP BY 1, 2, 3, 4
