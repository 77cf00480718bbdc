SELECT name_key, price_each, min(order_date) AS first_seen, max(order_date) AS last_seen,
       count(*) AS order_lines,
       if(row_number() OVER (PARTITION BY name_key ORDER BY min(order_date) DESC,
           price_each DESC) = 1,
          'Y', 'N') AS active_status
FROM {order_parts}
GROUP BY name_key, price_each
