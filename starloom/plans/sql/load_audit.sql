WITH routes AS {route_rows}, copied AS {quarantine_duplicates}, staged_orders AS {cleanse_orders},
     pending_facts AS {build_fact}, stored_facts AS {first_per_key}
SELECT 'landing' AS measure, count(*) AS row_count FROM landing_rows
UNION ALL SELECT 'incomplete', count(*) FROM routes WHERE reason = 'incomplete'
UNION ALL SELECT 'header', count(*) FROM routes WHERE reason = 'header'
UNION ALL SELECT 'bad_cast', count(*) FROM routes WHERE reason = 'bad_cast'
UNION ALL SELECT 'fast_path', count(*) FROM routes WHERE route = 'cleaned'
UNION ALL SELECT 'for_cleaning', count(*) FROM routes WHERE route = 'for_cleaning'
UNION ALL SELECT 'duplicate_groups', count(*) FROM copied
UNION ALL SELECT 'surplus_copies', coalesce(sum(copies - 1), 0)::BIGINT FROM copied
UNION ALL SELECT 'cleaned', count(*) FROM staged_orders
UNION ALL SELECT 'rekeyed', count(*) FROM staged_orders WHERE rekeyed
UNION ALL SELECT 'unplaceable', count(*) FROM {order_parts} WHERE NOT is_placeable
UNION ALL SELECT 'product_versions', count(*) FROM {product_dimension}
UNION ALL SELECT 'locations', count(*) FROM {location_dimension}
UNION ALL SELECT 'periods', count(*) FROM {time_dimension}
UNION ALL SELECT 'facts', count(*) FROM stored_facts
UNION ALL SELECT 'cube_cells', count(*) FROM {sales_cube}
