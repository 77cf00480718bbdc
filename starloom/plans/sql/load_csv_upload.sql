WITH landing_rows AS {landed_records}, stored_facts AS {run_load}
SELECT * FROM {sales_cube}
