-- Each stored version with its comparable name and its key numbers.
SELECT *, lower(trim(product_name, ' ')) AS name_key,
       product_key[4:]::BIGINT AS key_no, product_id[5:]::BIGINT AS id_no
FROM stored_products
