SELECT src_seq,
       regexp_full_match(quantity_ordered, '[1-9][0-9]*') IS TRUE AS quantity_ordered_ok,
       regexp_full_match(price_each, '[0-9]+\.[0-9]{2}') IS TRUE AS price_each_ok
FROM landing_rows
