SELECT * FROM {first_per_key} EXCEPT SELECT * FROM stored_facts
