SELECT * FROM {sales_cube}
WHERE time_id IN (SELECT time_id FROM {time_ancestors} WHERE own_time_level = 0
    AND time_node = 'Y2023')
  AND location_id IN (
    SELECT location_id FROM {location_ancestors} WHERE own_location_level = 0
           AND location_node = 'KV04010')
