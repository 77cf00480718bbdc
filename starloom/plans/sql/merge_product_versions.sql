WITH timeline AS (
    SELECT n.product_id, coalesce(n.product_id, 'new ' || c.product_id) AS history,
           coalesce(n.product_name, c.product_name) AS product_name, price_each, last_update_date,
           true AS is_candidate
    FROM {product_dimension} c LEFT JOIN {named_products} n ON n.name_key = lower(c.product_name)
    UNION ALL
    SELECT product_id, product_id, product_name, price_each, last_update_date, false
           FROM stored_products
), accepted AS (
    SELECT * FROM timeline
    QUALIFY is_candidate AND price_each IS DISTINCT FROM lag(price_each) OVER (
        PARTITION BY history ORDER BY last_update_date, price_each NULLS FIRST, is_candidate,
        product_name)
), numbered AS (
    SELECT *,
           next_version_no - 1 + row_number()
               OVER (ORDER BY product_name, last_update_date, price_each) AS key_no,
           next_product_no - 1 + dense_rank()
               OVER (PARTITION BY product_id ORDER BY product_name) AS id_no,
           row_number() OVER (PARTITION BY history ORDER BY last_update_date, price_each) AS place
    FROM accepted, {next_key}
), merged AS (
    SELECT *, false AS is_added FROM {keyed_versions}
    UNION ALL BY NAME
    SELECT printf('PK_%04d', key_no) AS product_key,
           coalesce(numbered.product_id, printf('PID_%04d', id_no)) AS product_id,
           product_name, price_each, last_update_date,
           if(numbered.product_id IS NULL AND place = 1, 'I', 'U') AS action_flag, key_no, true
               AS is_added
    FROM numbered
)
SELECT product_key, product_id, product_name, price_each, last_update_date,
       CASE WHEN NOT bool_or(is_added) OVER (PARTITION BY product_id) THEN active_status
            WHEN row_number() OVER (PARTITION BY product_id ORDER BY last_update_date DESC,
                key_no DESC) = 1
            THEN 'Y' ELSE 'N' END AS active_status,
       action_flag
FROM merged
