-- Each catalog edit with its comparable name and its place in the order of application.
SELECT *, lower(trim(product_name, ' ')) AS name_key,
       row_number() OVER (ORDER BY requested_at, edit_id) AS turn
FROM catalog_edits
