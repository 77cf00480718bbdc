WITH versions AS {keyed_versions}, hits AS (
    SELECT v.*, e.turn, e.requested_at, e.price_each AS asked,
           lag(e.price_each, 1, v.price_each) OVER (PARTITION BY v.product_key ORDER BY turn)
               AS standing
    FROM versions v JOIN {keyed_edits} e USING (name_key)
    WHERE edit_kind = 'change' AND e.price_each IS NOT NULL AND active_status = 'Y'
)
SELECT * REPLACE (
    coalesce(price_each,
             (SELECT asked FROM hits h WHERE h.product_key = p.product_key AND standing IS NULL))
                 AS price_each,
    if(product_key IN (SELECT product_key FROM hits WHERE asked != standing), 'N', active_status)
        AS active_status)
FROM stored_products p
UNION ALL
SELECT printf('PK_%04d', (SELECT max(key_no) FROM versions) + row_number()
       OVER (ORDER BY turn, key_no)),
       product_id, product_name, asked, date_trunc('second', requested_at),
       if(turn = max(turn) OVER (PARTITION BY product_key), 'Y', 'N'), 'U'
FROM hits
WHERE asked != standing
