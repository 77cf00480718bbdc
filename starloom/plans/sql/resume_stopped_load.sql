WITH facts AS (FROM stored_facts UNION ALL BY NAME FROM {appended_sales})
SELECT time_id, count(*) AS fact_rows, count(address_key) AS new_rows,
       sum(quantity_ordered)::BIGINT AS units, sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
FROM facts
GROUP BY ALL
