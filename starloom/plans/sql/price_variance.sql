SELECT product_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_lines,
       count(*) FILTER (price_each < list_price) AS lines_below,
       count(*) FILTER (price_each > list_price) AS lines_above,
       sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS billed_total,
       sum(total_sales)::DECIMAL(31, 2) AS list_total,
       (billed_total - list_total)::DECIMAL(31, 2) AS difference
FROM {asof_price}
WHERE list_price IS NOT NULL
GROUP BY 1, 2
