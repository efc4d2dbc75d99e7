-- Active lines planned in the delivery period, each with the list of its receipts so far.
-- uses: priced_lines valid_receipts
SELECT l.order_id, l.line_no, qty,
       ifnull(list({
           qty: qty_received, status: quality_status,
           late: received_date_msk - planned_delivery_date,
           late_utc: received_at_utc::DATE - planned_delivery_date
       }) FILTER (received_date_msk <= '2026-08-12'), []) AS got
FROM priced_lines l LEFT JOIN valid_receipts USING (order_id, line_no)
WHERE l.status = 'active' AND planned_delivery_date BETWEEN '2026-02-01' AND '2026-07-31'
GROUP BY ALL
