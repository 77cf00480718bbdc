SELECT request_id, member_id AS time_id, member_name AS time_desc, member_level AS time_level,
       parent_id
FROM {requested_members}
WHERE hierarchy_name = 'time'
