-- Each time member with itself and every node above it. Only unsound links repeat a level.
SELECT member_id AS time_id, member_level AS own_time_level, ancestor_id AS time_node,
       ancestor_level AS time_node_level,
       distance = min(distance) OVER (PARTITION BY member_id, ancestor_level) AS is_nearest_time
FROM {hierarchy_closure}
WHERE hierarchy_name = 'time'
