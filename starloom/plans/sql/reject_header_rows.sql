-- The lower-cased title of each field in a header line.
WITH titles (field, title) AS (
    VALUES ('order_id', 'order id'), ('product', 'product name'),
    ('quantity_ordered', 'quantity ordered'),
           ('price_each', 'price each'), ('order_date', 'order date'),
           ('purchase_address', 'purchase address')
), cells AS (
    SELECT * FROM landing_rows
    UNPIVOT (content FOR field IN (order_id, product, quantity_ordered, price_each, order_date,
        purchase_address))
)
SELECT * FROM landing_rows
WHERE src_seq IN (SELECT src_seq FROM cells JOIN titles USING (field) WHERE lower(content) = title)
