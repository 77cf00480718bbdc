WITH versions AS (
    SELECT min(min(trim(product, ' '))) OVER (PARTITION BY name_key) AS product_name,
           price_each, min(order_date) AS last_update_date
    FROM {order_parts}
    GROUP BY name_key, price_each
)
SELECT printf('PK_%04d', row_number() OVER (ORDER BY product_name, last_update_date, price_each))
       AS product_key,
       printf('PID_%04d', dense_rank() OVER (ORDER BY product_name)) AS product_id,
       *,
       if(lead(price_each) OVER history IS NULL, 'Y', 'N') AS active_status,
       if(lag(price_each) OVER history IS NULL, 'I', 'U') AS action_flag
FROM versions
WINDOW history AS (PARTITION BY product_name ORDER BY last_update_date, price_each)
