SELECT p.* REPLACE (coalesce(e.price_each, p.price_each) AS price_each), edit_id AS applied_edit_id
FROM stored_products p
LEFT JOIN (SELECT * FROM {keyed_edits} WHERE edit_kind = 'correct' AND price_each IS NOT NULL) e
    ON e.product_key = p.product_key AND active_status = 'N'
QUALIFY row_number() OVER (PARTITION BY p.product_key ORDER BY turn DESC) = 1
