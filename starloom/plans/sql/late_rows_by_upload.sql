SELECT upload_no, date_trunc('month', v.order_date)::DATE AS order_month, count(*) AS order_lines,
       sum(v.quantity_ordered * v.price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS billed_total,
       min(upload_no) OVER (PARTITION BY order_month) AS first_upload_no,
       upload_no > first_upload_no AS is_late
FROM landing_rows JOIN {stream_validate_rows} v USING (src_seq)
WHERE reason IS NULL
GROUP BY 1, 2
