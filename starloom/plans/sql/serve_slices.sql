WITH days AS (SELECT * FROM {time_ancestors} WHERE own_time_level = 0),
     streets AS (SELECT * FROM {location_ancestors} WHERE own_location_level = 0)
SELECT request_id, c.*
FROM slice_requests r
JOIN {sales_cube} c ON r.product_id IS NULL OR r.product_id = c.product_id
LEFT JOIN days d ON d.time_node = r.time_node AND d.time_id = c.time_id
LEFT JOIN streets s ON s.location_node = r.location_node AND s.location_id = c.location_id
WHERE d.time_node IS NOT DISTINCT FROM r.time_node AND s.location_node IS NOT DISTINCT
    FROM r.location_node
