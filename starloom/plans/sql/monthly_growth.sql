WITH months AS {state_months}
SELECT m.state_id, m.month_id, m.total_sales_sum,
       p.total_sales_sum AS previous_month_sum, y.total_sales_sum AS previous_year_sum,
       m.total_sales_sum::DOUBLE / nullif(y.total_sales_sum, 0)::DOUBLE AS year_ratio,
       (SELECT sum(total_sales_sum)::DECIMAL(31, 2) FROM months e
        WHERE e.state_id = m.state_id AND year(e.first_day) = year(m.first_day)
          AND e.first_day <= m.first_day) AS year_to_date_sum
FROM months m
LEFT JOIN months p ON p.state_id = m.state_id AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.state_id = m.state_id AND y.first_day = m.first_day - INTERVAL 1 YEAR
