-- Each staged order with its parts and, if its product is stored, the version then in force.
WITH named AS (
    SELECT o.*, product_id FROM {order_parts} o LEFT JOIN {named_products} USING (name_key)
), versions AS (
    SELECT * FROM {keyed_versions}
    QUALIFY row_number() OVER (PARTITION BY product_id, last_update_date ORDER BY key_no DESC) = 1
)
SELECT o.*, v.product_key, v.price_each AS list_price,
       (o.quantity_ordered * v.price_each::DECIMAL(21, 2))::DECIMAL(21, 2) AS total_sales
FROM named o ASOF LEFT JOIN versions v ON o.product_id = v.product_id
    AND o.order_date >= v.last_update_date
