SELECT product_key, o.product_id, o.price_each AS old_price, n.price_each AS new_price,
       count(order_date) AS order_lines, coalesce(sum(quantity_ordered), 0)::BIGINT AS units,
       (units * (new_price::DECIMAL(21, 2) - coalesce(old_price, 0)))::DECIMAL(31, 2)
           AS value_change
FROM stored_products o JOIN {correct_prices} n USING (product_key)
    LEFT JOIN {asof_price} USING (product_key)
WHERE o.price_each IS DISTINCT FROM n.price_each
GROUP BY 1, 2, 3, 4
