SELECT * EXCLUDE (source_order_id, rekeyed) FROM {cleanse_orders} WHERE NOT rekeyed
