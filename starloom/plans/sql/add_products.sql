WITH accepted AS (
    SELECT *, regexp_extract_all(trim(product_name, ' '), '[\pL\p{Nd}]+|[^\pL\p{Nd}]') AS runs
    FROM {keyed_edits} ANTI JOIN {active_prices} USING (name_key)
    WHERE edit_kind = 'add' AND name_key != '' AND price_each IS NOT NULL
    QUALIFY turn = min(turn) OVER (PARTITION BY name_key)
)
SELECT * FROM stored_products
UNION ALL
SELECT printf('PK_%04d', next_version_no - 1 + row_number() OVER (ORDER BY turn)),
       printf('PID_%04d', next_product_no - 1 + row_number() OVER (ORDER BY turn)),
       array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], ''),
       price_each, date_trunc('second', requested_at), 'Y', 'I'
FROM accepted, {next_key}
