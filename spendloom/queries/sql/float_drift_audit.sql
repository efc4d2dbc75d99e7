-- uses: valid_receipts priced_lines
SELECT order_id, line_no, qty, count(*) AS receipts,
       qty::VARCHAR::DOUBLE - list_reduce(
           list(qty_received::VARCHAR::DOUBLE ORDER BY received_at_utc, receipt_id),
           lambda total, part: total + part) AS shortfall
FROM priced_lines JOIN valid_receipts USING (order_id, line_no)
WHERE status = 'active' AND quality_status = 'accepted'
GROUP BY 1, 2, 3 HAVING sum(qty_received) = qty AND shortfall > 0
