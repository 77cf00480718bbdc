SELECT upper(state) AS state_id, lower(city) AS city_key, hour(order_date)::INT AS order_hour,
       count(*) AS order_lines,
       sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS billed_total,
       rank() OVER (PARTITION BY state_id, city_key ORDER BY count(*) DESC, order_hour) = 1
           AS is_peak
FROM {order_parts}
WHERE is_placeable
GROUP BY 1, 2, 3
