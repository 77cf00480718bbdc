-- Each fact once for every pair of a time node and a location node at or above it.
SELECT *
FROM stored_facts JOIN {time_ancestors} USING (time_id)
    JOIN {location_ancestors} USING (location_id)
