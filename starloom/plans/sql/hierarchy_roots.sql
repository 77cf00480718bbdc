SELECT * FROM {hierarchy_members} WHERE member_level = if(hierarchy_name = 'time', 4, 3)
