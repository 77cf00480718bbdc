SELECT * FROM {sales_cube} WHERE product_id = 'PID_0001'
