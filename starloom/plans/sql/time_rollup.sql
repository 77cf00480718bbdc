SELECT p.time_id, time_desc, time_level, count(product_id) AS fact_rows,
       coalesce(sum(quantity_ordered), 0)::BIGINT AS units, count(DISTINCT product_id) AS products,
       sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
FROM stored_periods p
JOIN {time_ancestors} a ON a.time_node = p.time_id
LEFT JOIN stored_facts f ON f.time_id = a.time_id
GROUP BY ALL
