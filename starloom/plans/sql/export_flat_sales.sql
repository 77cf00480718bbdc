WITH periods AS (
    SELECT time_id,
           max(time_node) FILTER (time_node_level = 1) AS month_id,
           max(time_node) FILTER (time_node_level = 2) AS quarter_id,
           max(time_node) FILTER (time_node_level = 3) AS half_id,
           max(time_node) FILTER (time_node_level = 4) AS year_id
    FROM {time_ancestors}
    WHERE is_nearest_time
    GROUP BY ALL
), places AS (
    SELECT a.location_id,
           max(location_name) FILTER (location_node = a.location_id) AS address,
           max(location_name) FILTER (location_level = 1) AS city_name,
           max(location_node) FILTER (location_level = 2) AS zip_id,
           max(location_node) FILTER (location_level = 3) AS state_id
    FROM {location_ancestors} a JOIN stored_locations l ON l.location_id = a.location_node
    WHERE is_nearest_location
    GROUP BY ALL
), names AS (
    SELECT product_id, product_name FROM {keyed_versions}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY key_no DESC) = 1
)
SELECT *
FROM stored_facts
LEFT JOIN names USING (product_id) LEFT JOIN places USING (location_id)
    LEFT JOIN periods USING (time_id)
