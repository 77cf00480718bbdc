WITH totals AS (
    SELECT l.*, count(product_id) AS fact_rows, sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
    FROM stored_locations l
    JOIN {location_ancestors} a ON a.location_node = l.location_id
    LEFT JOIN stored_facts f ON f.location_id = a.location_id
    GROUP BY ALL
)
SELECT t.*, t.total_sales_sum::DOUBLE / nullif(p.total_sales_sum, 0)::DOUBLE AS share_of_parent
FROM totals t LEFT JOIN totals p ON p.location_id = t.parent_id
