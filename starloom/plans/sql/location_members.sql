SELECT request_id, member_id AS location_id, member_name AS location_name,
       member_level AS location_level, parent_id
FROM {requested_members}
WHERE hierarchy_name = 'location'
