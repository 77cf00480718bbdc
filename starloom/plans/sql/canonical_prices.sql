SELECT src_seq,
       CASE WHEN regexp_full_match(price_each, '[0-9]+(\.[0-9]{1,2})?')
            THEN regexp_extract(price_each || if(contains(price_each, '.'), '0', '.00'),
                                '^0*([0-9]+\.[0-9]{2})', 1)
            ELSE price_each END AS price_each
FROM landing_rows
