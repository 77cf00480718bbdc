WITH member_requests (request_id, hierarchy_name, grain, top_node) AS (
    VALUES (1, 'time', NULL::INT, 'Y2023'), (2, 'location', NULL, 'KV'))
SELECT * EXCLUDE (request_id) FROM {requested_members}
