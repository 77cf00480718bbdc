WITH sightings AS (
    SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY order_date, price_each)
              - row_number() OVER (PARTITION BY name_key, price_each ORDER BY order_date) AS stretch
    FROM (SELECT DISTINCT name_key, order_date, price_each FROM {order_parts})
)
SELECT name_key, row_number() OVER history AS version_no, price_each,
       lag(price_each) OVER history AS previous_price, min(order_date) AS valid_from,
       lead(min(order_date)) OVER history AS valid_to
FROM sightings
GROUP BY name_key, price_each, stretch
WINDOW history AS (PARTITION BY name_key ORDER BY min(order_date), price_each)
