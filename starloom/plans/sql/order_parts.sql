-- Each staged order with its product key, calendar parts and address parts.
WITH pieces AS (
    SELECT *, string_split(trim(purchase_address, ' '), ',') AS piece FROM staged_orders
), parts AS (
    SELECT *, lower(trim(product, ' ')) AS name_key,
           strftime(order_date, '%m') AS month, strftime(order_date, '%d') AS day,
           printf('%04d', year(order_date)) AS year,
           if(month(order_date) <= 6, '01', '02') AS halfyear, '0' || quarter(order_date)
               AS quarter,
           piece[1] AS street, ltrim(coalesce(piece[2], ''), ' ') AS city,
           coalesce(string_split(piece[3], ' ')[2], '') AS state,
           coalesce(string_split(piece[3], ' ')[3], '') AS zip_code
    FROM pieces
)
SELECT *, concat('D', year, halfyear, quarter, month, day) AS time_id,
       regexp_full_match(state, '[A-Za-z]+') AND regexp_full_match(zip_code, '[0-9]+')
           AS is_placeable,
       lower(trim(printf('%s, %s, %s %s', street, city, state, zip_code), ' ')) AS address_key
FROM parts
