WITH selling AS (
    SELECT DISTINCT location_node AS state_id,
           try_strptime(time_id[2:5] || time_id[10:13], '%Y%m%d')::DATE AS day
    FROM stored_facts JOIN {location_ancestors} USING (location_id)
    WHERE is_nearest_location AND location_node_level = 3
        AND regexp_full_match(time_id, 'D[0-9]{12}')
)
SELECT a.state_id, a.day + 1 AS first_day, b.day - 1 AS last_day, (b.day - a.day - 1)::INT
       AS missing_days
FROM selling a ASOF JOIN selling b ON a.state_id = b.state_id AND a.day < b.day
WHERE b.day - a.day > 1
