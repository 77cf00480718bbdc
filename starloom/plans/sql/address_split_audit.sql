SELECT trim(purchase_address, ' ') AS address,
       CASE WHEN len(piece) < 3 THEN 'too_few_commas'
            WHEN len(piece) > 3 THEN 'too_many_commas'
            WHEN NOT regexp_full_match(state, '[A-Za-z]+') THEN 'bad_state'
            WHEN NOT is_placeable THEN 'bad_zip'
            WHEN '' IN (street, city) THEN 'empty_piece' END AS problem,
       is_placeable, count(*) AS order_lines,
       sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS billed_total
FROM {order_parts}
WHERE problem IS NOT NULL
GROUP BY ALL
