SELECT order_id, product_id, location_id, time_id, count(*) AS fact_rows,
       min(quantity_ordered) AS min_quantity, max(quantity_ordered) AS max_quantity,
       coalesce(sum(total_sales), 0)::DECIMAL(31, 2) AS total_sales_sum,
       coalesce(sum(total_sales) FILTER (place > 1), 0)::DECIMAL(31, 2) AS excess_sales
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id, location_id, time_id
                                   ORDER BY quantity_ordered DESC, total_sales DESC NULLS LAST)
                                       AS place
      FROM stored_facts)
GROUP BY ALL
HAVING count(*) > 1
