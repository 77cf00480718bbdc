SELECT order_date::DATE AS order_day, product_id, count(*) AS order_lines,
       sum(quantity_ordered)::BIGINT AS units, count(*) - count(total_sales) AS unpriced_lines,
       sum(total_sales)::DECIMAL(31, 2) AS total_sales_sum
FROM {valued_orders}
GROUP BY ALL
