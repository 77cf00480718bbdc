WITH calls AS (
    SELECT *, (name_key != '' AND price_each IS NOT NULL) IS TRUE AS is_valid
    FROM {keyed_edits}
    WHERE edit_kind IN ('add', 'change')
), met AS (
    SELECT c.*, a.price_each AS listed_price,
           a.name_key IS NOT NULL OR count(*) FILTER (edit_kind = 'add') OVER earlier > 0
               AS is_known
    FROM calls c LEFT JOIN {active_prices} a ON a.name_key = c.name_key
    WHERE is_valid
    WINDOW earlier AS (PARTITION BY c.name_key ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING
        AND 1 PRECEDING)
), applied AS (
    SELECT *, coalesce(arg_max(price_each, turn) FILTER (is_known = (edit_kind = 'change'))
                           OVER (PARTITION BY name_key ORDER BY turn), listed_price) AS price_after
    FROM met
), compared AS (
    SELECT *, lag(price_after, 1, listed_price) OVER (PARTITION BY name_key ORDER BY turn)
           AS price_before
    FROM applied
)
SELECT edit_id, edit_kind, name_key,
       CASE WHEN NOT is_known THEN if(edit_kind = 'add', 'added', 'not_found')
            WHEN edit_kind = 'add' THEN 'exists'
            ELSE if(price_before = price_after, 'unchanged', 'changed') END AS outcome,
       price_before, price_after
FROM compared
UNION ALL
SELECT edit_id, edit_kind, name_key, 'invalid', NULL, NULL FROM calls WHERE NOT is_valid
