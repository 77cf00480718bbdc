SELECT product_key, product_id, price_each, last_update_date AS valid_from,
       lead(last_update_date) OVER history AS valid_to,
       (price_each - lag(price_each) OVER history)::DECIMAL(21, 2) AS price_step
FROM {keyed_versions}
WINDOW history AS (PARTITION BY product_id ORDER BY last_update_date, key_no)
