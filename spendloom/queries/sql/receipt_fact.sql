-- uses: valid_receipts priced_lines
SELECT receipt_id, order_id, line_no, received_at_utc, received_date_msk, qty_received,
       quality_status, warehouse_code, status = 'cancelled' AS dq_line_cancelled,
       received_msk < ordered_at AS dq_before_order
FROM valid_receipts JOIN priced_lines USING (order_id, line_no)
