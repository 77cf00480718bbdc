SELECT field_name, lower(trim(raw_value, ' ')) AS field_value, count(*) AS estimated_rows
FROM landing_rows UNPIVOT (raw_value FOR field_name IN (order_id, product, purchase_address))
GROUP BY 1, 2
HAVING count(*) * 500 >= (SELECT count(*) FROM landing_rows)
