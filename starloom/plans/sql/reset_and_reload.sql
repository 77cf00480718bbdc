WITH pending_facts AS {build_fact}
SELECT 'products' AS table_name, (SELECT count(*) FROM stored_products) AS rows_before,
       0::BIGINT AS rows_after_reset, count(*) AS rows_after_load
FROM {product_dimension}
UNION ALL SELECT 'locations', (SELECT count(*) FROM stored_locations), 0, count(*)
    FROM {location_dimension}
UNION ALL SELECT 'periods', (SELECT count(*) FROM stored_periods), 0, count(*) FROM {time_dimension}
UNION ALL SELECT 'facts', (SELECT count(*) FROM stored_facts), 0, count(*) FROM {first_per_key}
