WITH versions AS {keyed_versions}, offenders (check_name, subject) AS (
    SELECT 'fact_product', product_id FROM stored_facts ANTI JOIN stored_products USING (product_id)
    UNION ALL SELECT 'fact_location', location_id FROM stored_facts
        ANTI JOIN stored_locations USING (location_id)
    UNION ALL SELECT 'fact_time', time_id FROM stored_facts ANTI JOIN stored_periods USING (time_id)
    UNION ALL SELECT m.hierarchy_name || '_parent', m.parent_id
              FROM {hierarchy_members} m ANTI JOIN {hierarchy_members} p
                  ON p.hierarchy_name = m.hierarchy_name AND p.member_id = m.parent_id
              WHERE m.parent_id IS NOT NULL
    UNION ALL SELECT 'no_active_version', product_id FROM versions
              QUALIFY NOT bool_or(active_status = 'Y') OVER (PARTITION BY product_id)
    UNION ALL SELECT 'many_active_versions', product_id FROM versions WHERE active_status = 'Y'
              QUALIFY count(*) OVER (PARTITION BY product_id) > 1
    UNION ALL SELECT 'name_shared', name_key FROM versions WHERE name_key IS NOT NULL
              QUALIFY count(DISTINCT product_id) OVER (PARTITION BY name_key) > 1
    UNION ALL SELECT 'address_shared', lower(trim(location_name, ' ')) AS address_key
              FROM stored_locations WHERE location_level = 0
              QUALIFY count(*) OVER (PARTITION BY address_key) > 1
)
SELECT check_name, subject, count(*) AS row_count FROM offenders GROUP BY ALL
