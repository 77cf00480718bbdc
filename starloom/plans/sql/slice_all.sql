SELECT * FROM {sales_cube}
