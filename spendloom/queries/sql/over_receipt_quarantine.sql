-- uses: valid_receipts priced_lines
SELECT receipt_id, order_id, line_no, received_at_utc, qty_received,
       sum(qty_received) OVER (PARTITION BY order_id, line_no ORDER BY received_at_utc, receipt_id)
           ::DECIMAL(28, 4) AS running_qty,
       qty AS qty_ordered
FROM valid_receipts JOIN priced_lines USING (order_id, line_no)
QUALIFY 2 * running_qty > 3 * qty
