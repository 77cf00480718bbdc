WITH facts AS (SELECT *, false AS is_new FROM stored_facts UNION ALL SELECT *, true
    FROM {append_new_facts})
SELECT product_id, time_id, location_id, count(*) FILTER (is_new) AS new_facts,
       (sum(total_sales) FILTER (NOT is_new))::DECIMAL(31, 2) AS previous_sum,
       sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
FROM facts
GROUP BY CUBE (1, 2, 3)
HAVING new_facts > 0
