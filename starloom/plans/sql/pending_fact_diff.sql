WITH assessed AS (
    SELECT time_id, quantity_ordered, total_sales,
           row_number() OVER (PARTITION BY order_id, product_id, location_id, time_id
                              ORDER BY quantity_ordered DESC, total_sales DESC NULLS LAST) AS place,
           (SELECT bool_or(s.quantity_ordered = p.quantity_ordered
                           AND s.total_sales IS NOT DISTINCT FROM p.total_sales)
            FROM stored_facts s
            WHERE s.order_id IS NOT DISTINCT FROM p.order_id AND s.product_id = p.product_id
              AND s.location_id = p.location_id AND s.time_id = p.time_id) AS is_same
    FROM pending_facts p
)
SELECT time_id,
       CASE WHEN place > 1 THEN 'surplus' WHEN is_same THEN 'stored'
            WHEN NOT is_same THEN 'changed' ELSE 'new' END AS status,
       count(*) AS fact_rows, sum(quantity_ordered)::BIGINT AS units,
       sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
FROM assessed
GROUP BY ALL
