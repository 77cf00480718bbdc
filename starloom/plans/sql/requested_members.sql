-- The answer to every member request.
SELECT request_id, m.*
FROM member_requests r
JOIN {hierarchy_closure} c ON c.hierarchy_name = r.hierarchy_name AND c.ancestor_id = r.top_node
JOIN {hierarchy_members} m ON m.hierarchy_name = c.hierarchy_name AND m.member_id = c.member_id
WHERE grain = m.member_level OR grain IS NULL AND m.member_id != top_node
UNION ALL
SELECT request_id, m.*
FROM member_requests r JOIN {hierarchy_roots} m ON m.hierarchy_name = r.hierarchy_name
WHERE top_node IS NULL
