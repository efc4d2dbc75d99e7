-- uses: typed_receipts typed_headers latest_lines
SELECT * FROM (
    SELECT receipt_id, order_id, line_no, count(*) AS copies,
           ifnull(status = 'cancelled', false) AS on_cancelled_line,
           ifnull(received_msk < ordered_at, false) AS before_order,
           ifnull(quality_status = 'partially_rejected', false) AS partly_rejected,
           ifnull(received_date_msk > '2026-08-12', false) AS after_as_of
    FROM typed_receipts LEFT JOIN latest_lines USING (order_id, line_no)
    LEFT JOIN typed_headers USING (order_id)
    GROUP BY ALL
)
WHERE on_cancelled_line OR before_order OR partly_rejected OR after_as_of
