WITH above AS (SELECT * FROM {time_ancestors} WHERE is_nearest_time)
SELECT product_id, y.time_node AS year_id,
       coalesce(sum(total_sales) FILTER (q.time_node LIKE '%01'), 0)::DECIMAL(31, 2) AS q1_sales,
       coalesce(sum(total_sales) FILTER (q.time_node LIKE '%02'), 0)::DECIMAL(31, 2) AS q2_sales,
       coalesce(sum(total_sales) FILTER (q.time_node LIKE '%03'), 0)::DECIMAL(31, 2) AS q3_sales,
       coalesce(sum(total_sales) FILTER (q.time_node LIKE '%04'), 0)::DECIMAL(31, 2) AS q4_sales,
       coalesce(sum(total_sales), 0)::DECIMAL(31, 2) AS year_sales
FROM stored_facts JOIN above q USING (time_id) JOIN above y USING (time_id)
WHERE q.time_node_level = 2 AND y.time_node_level = 4
GROUP BY ALL
