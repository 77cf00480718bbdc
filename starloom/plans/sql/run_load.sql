WITH staged_orders AS {cleanse_orders}, pending_facts AS {build_fact}
SELECT * FROM {first_per_key}
