WITH shown AS (
    SELECT DISTINCT upper(state) AS state_id, zip_code,
           min(state) OVER (PARTITION BY upper(state)) AS state_name,
           min(city) OVER (PARTITION BY upper(state), lower(city)) AS city_name,
           min(street) OVER (PARTITION BY upper(state), lower(city), lower(street)) AS street_name
    FROM {order_parts}
    WHERE is_placeable
), paths AS (
    SELECT [state_id, zip_code,
            'C' || dense_rank() OVER (PARTITION BY state_id ORDER BY city_name),
            'S' || dense_rank() OVER (PARTITION BY state_id, city_name ORDER BY street_name)]
                AS steps,
           [state_name, printf('%s %s', state_name, zip_code),
            printf('%s, %s %s', city_name, state_name, zip_code),
            printf('%s, %s, %s %s', street_name, city_name, state_name, zip_code)] AS labels
    FROM shown
)
SELECT DISTINCT array_to_string(steps[:depth], '') AS location_id, labels[depth] AS location_name,
       4 - depth AS location_level,
       CASE WHEN depth > 1 THEN array_to_string(steps[:depth - 1], '') END AS parent_id
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM paths)
