-- Each location member with itself and every node above it. Only unsound links repeat a level.
SELECT member_id AS location_id, member_level AS own_location_level, ancestor_id AS location_node,
       ancestor_level AS location_node_level,
       distance = min(distance) OVER (PARTITION BY member_id, ancestor_level) AS is_nearest_location
FROM {hierarchy_closure}
WHERE hierarchy_name = 'location'
