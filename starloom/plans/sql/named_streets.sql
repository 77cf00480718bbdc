-- The street that each stored address stands for.
SELECT lower(trim(location_name, ' ')) AS address_key, min(location_id) AS location_id
FROM stored_locations
WHERE location_level = 0
GROUP BY ALL
