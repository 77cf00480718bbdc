SELECT src_seq, source_order_id, order_id FROM {cleanse_orders} WHERE rekeyed
