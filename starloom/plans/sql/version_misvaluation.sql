WITH versions AS {first_seen_prices}, valued AS (
    SELECT o.name_key, o.quantity_ordered, o.price_each AS billed_price, v.price_each
    FROM {order_parts} o
    ASOF JOIN (SELECT name_key, first_seen, max(price_each) AS price_each
        FROM versions GROUP BY ALL) v
        ON o.name_key = v.name_key AND o.order_date >= v.first_seen
)
SELECT name_key, price_each, first_seen, order_lines AS lines_billed, count(billed_price)
       AS lines_valued,
       count(*) FILTER (billed_price != price_each) AS lines_misvalued,
       coalesce(sum(quantity_ordered * (price_each::DECIMAL(21, 2) - billed_price)), 0)::DECIMAL(31,
           2)
           AS overstatement
FROM versions LEFT JOIN valued USING (name_key, price_each)
GROUP BY 1, 2, 3, 4
