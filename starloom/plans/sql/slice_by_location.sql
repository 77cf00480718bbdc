SELECT * FROM {sales_cube}
WHERE location_id IN (
    SELECT location_id FROM {location_ancestors} WHERE own_location_level = 0
           AND location_node = 'KV')
