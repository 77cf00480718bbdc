SELECT order_id, order_date, month, day, year, halfyear, quarter FROM {order_parts}
