SELECT * FROM {sales_cube}
WHERE time_id IN (SELECT time_id FROM {time_ancestors} WHERE own_time_level = 0
    AND time_node = 'Q20230204')
