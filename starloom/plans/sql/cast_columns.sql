WITH typed AS (
    SELECT l AS raw,
           CASE WHEN regexp_full_match(order_id, ' *[+-]?[0-9]{1,18} *')
                THEN try_cast(order_id AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(quantity_ordered, ' *[+-]?[0-9]+ *')
                THEN try_cast(quantity_ordered AS INT) END AS quantity,
           CASE WHEN regexp_full_match(price_each, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN try_cast(regexp_replace(price_each, '(\.[0-9]{3})[0-9]+', '\1')
                    AS DECIMAL(30, 3))
           END AS price,
           ordered_at
    FROM landing_rows l JOIN {parse_timestamps} USING (src_seq)
), checked AS (
    SELECT * REPLACE (CASE WHEN abs(round(price, 2)) < 100000000
                           THEN round(price, 2)::DECIMAL(10, 2) END AS price)
    FROM typed
)
SELECT raw.src_seq, id AS order_id, quantity AS quantity_ordered, price AS price_each,
       ordered_at AS order_date,
       [id IS NULL, quantity IS NULL, price IS NULL, ordered_at IS NULL]
           != [raw.order_id IS NULL, raw.quantity_ordered IS NULL, raw.price_each IS NULL,
               raw.order_date IS NULL] AS bad_cast
FROM checked
