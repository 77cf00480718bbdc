-- The product and price of each active name.
SELECT name_key, product_id, price_each
FROM {keyed_versions}
WHERE name_key IS NOT NULL AND active_status = 'Y'
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY key_no DESC) = 1
