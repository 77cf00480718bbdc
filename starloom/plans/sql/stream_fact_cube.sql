SELECT product_id, time_id, count(*) AS fact_rows, sum(total_sales)::DECIMAL(31, 2)
       AS total_sales_sum
FROM (FROM stored_facts UNION ALL (FROM pending_facts EXCEPT FROM stored_facts))
GROUP BY CUBE (1, 2)
HAVING count(*) > 0
