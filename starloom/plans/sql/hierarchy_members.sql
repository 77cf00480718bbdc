-- The members of both hierarchies under common column names.
SELECT 'time' AS hierarchy_name, time_id AS member_id, time_desc AS member_name,
       time_level AS member_level, parent_id
FROM stored_periods
UNION ALL
SELECT 'location', * FROM stored_locations
