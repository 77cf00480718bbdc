-- The product that each stored name stands for.
SELECT name_key, product_id, product_name
FROM {keyed_versions}
WHERE name_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY key_no DESC) = 1
