WITH cut AS (
    SELECT src_seq, order_date,
           regexp_extract(trim(order_date, ' '),
                          '^(\d\d?)/(\d\d?)/(\d\d|\d{4})(?: (\d\d?):(\d\d?)(?::(\d\d?))?)?$',
                          ['mo', 'd', 'y', 'h', 'mi', 's']) AS p
    FROM landing_rows
), numbers AS (
    SELECT src_seq, order_date, p.mo AS mo, p.d AS d,
           try_cast(p.y AS INT) + CASE WHEN length(p.y) = 4 THEN 0 WHEN p.y < '70' THEN 2000
               ELSE 1900 END AS y,
           coalesce(try_cast(p.h AS INT), 0) AS h,
           coalesce(try_cast(p.mi AS INT), 0) AS mi,
           coalesce(try_cast(p.s AS INT), 0) AS s
    FROM cut
)
SELECT src_seq, order_date,
       CASE WHEN y > 0 AND h < 24 AND mi < 60 AND s < 60
            THEN try_cast(printf('%04d-%s-%s', y, mo, d)
                AS DATE) + to_seconds(h * 3600 + mi * 60 + s)
       END AS ordered_at
FROM numbers
