SELECT name_key, product_id, coalesce(arg_max(e.price_each, turn), a.price_each) AS price_each,
       arg_max(edit_id, turn) AS last_edit_id, count(edit_id) AS edit_count
FROM {active_prices} a
LEFT JOIN (SELECT * FROM {keyed_edits} WHERE edit_kind = 'change'
    AND price_each IS NOT NULL) e USING (name_key)
GROUP BY name_key, product_id, a.price_each
