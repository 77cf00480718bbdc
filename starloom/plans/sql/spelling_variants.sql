WITH spelled AS (
    SELECT field_name, spelling, count(*) AS lines
    FROM {trim_text} UNPIVOT (spelling FOR field_name IN (product, purchase_address))
    GROUP BY ALL
)
SELECT field_name, lower(spelling) AS match_key, count(*) AS spellings, sum(lines)::BIGINT
       AS order_lines,
       min(spelling) AS smallest_spelling,
       first(spelling ORDER BY lines DESC, spelling) AS commonest_spelling
FROM spelled
GROUP BY 1, 2
HAVING count(*) > 1
