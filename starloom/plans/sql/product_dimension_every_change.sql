WITH spellings AS (
    SELECT name_key, min(trim(product, ' ')) AS product_name FROM {order_parts} GROUP BY name_key
)
SELECT printf('PK_%04d', row_number() OVER (ORDER BY product_name, version_no)) AS product_key,
       printf('PID_%04d', dense_rank() OVER (ORDER BY product_name)) AS product_id,
       product_name, price_each, valid_from AS last_update_date,
       if(valid_to IS NULL, 'Y', 'N') AS active_status,
       if(version_no = 1, 'I', 'U') AS action_flag
FROM {price_change_history} JOIN spellings USING (name_key)
