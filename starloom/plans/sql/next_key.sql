SELECT coalesce(max(key_no), 0) + 1 AS next_version_no, coalesce(max(id_no), 0) + 1
       AS next_product_no
FROM {keyed_versions}
