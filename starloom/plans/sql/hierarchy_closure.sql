WITH RECURSIVE members AS {hierarchy_members}, climb AS (
    SELECT hierarchy_name, member_id, member_id AS ancestor_id, member_level,
           member_level AS ancestor_level, 0 AS distance, parent_id, [member_id] AS seen
    FROM members
    UNION ALL
    SELECT c.hierarchy_name, c.member_id, m.member_id, c.member_level, m.member_level, distance + 1,
           m.parent_id, list_append(seen, m.member_id)
    FROM climb c JOIN members m ON m.hierarchy_name = c.hierarchy_name AND m.member_id = c.parent_id
    WHERE NOT list_contains(seen, m.member_id)
)
SELECT * EXCLUDE (parent_id, seen) FROM climb
