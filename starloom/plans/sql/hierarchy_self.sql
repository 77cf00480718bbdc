WITH member_requests (request_id, hierarchy_name, grain, top_node) AS (
    VALUES (1, 'time', 4, 'Y2023'), (2, 'location', 3, 'KV'))
SELECT * EXCLUDE (request_id) FROM {requested_members}
