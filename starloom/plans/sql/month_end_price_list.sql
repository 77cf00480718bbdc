WITH months AS (
    SELECT time_id AS month_id, time_id[3:6] || time_id[-2:] AS code FROM stored_periods
           WHERE time_level = 1
)
SELECT month_id, product_id, product_key, price_each,
       count(*) FILTER (strftime(last_update_date, '%Y%m') = code)
           OVER (PARTITION BY month_id, product_id) AS versions_in_month
FROM months JOIN {keyed_versions} ON strftime(last_update_date, '%Y%m') <= code
QUALIFY row_number() OVER (PARTITION BY month_id, product_id ORDER BY last_update_date DESC,
    key_no DESC) = 1
