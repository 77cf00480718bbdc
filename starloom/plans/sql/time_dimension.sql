WITH paths AS (
    SELECT DISTINCT [year, halfyear, quarter, month, day] AS steps,
           [year, 'half ' || halfyear, 'quarter ' || quarter, 'month ' || month, 'day ' || day]
               AS labels,
           ['Y', 'HY', 'Q', 'MO', 'D'] AS prefixes
    FROM {order_parts}
)
SELECT DISTINCT prefixes[depth] || array_to_string(steps[:depth], '') AS time_id,
       array_to_string(labels[:depth], ', ') AS time_desc, 5 - depth AS time_level,
       CASE WHEN depth > 1 THEN prefixes[depth - 1] || array_to_string(steps[:depth - 1], '') END
           AS parent_id
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS depth FROM paths)
