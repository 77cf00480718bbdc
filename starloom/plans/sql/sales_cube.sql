SELECT product_id, time_id, location_id, sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
FROM stored_facts
GROUP BY CUBE (1, 2, 3)
HAVING count(*) > 0
