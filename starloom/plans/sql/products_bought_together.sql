WITH items AS (
    SELECT DISTINCT order_id, order_date, lower(purchase_address) AS address, lower(product) AS name
    FROM {stream_validate_rows}
    WHERE reason IS NULL AND product != ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS orders FROM items
)
SELECT a.name AS product_a, b.name AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b
FROM counted a JOIN counted b USING (order_id, order_date, address)
WHERE a.name < b.name
GROUP BY ALL
