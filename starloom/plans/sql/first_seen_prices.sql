SELECT name_key, price_each, min(order_date) AS first_seen, count(*) AS order_lines
FROM {order_parts}
GROUP BY ALL
