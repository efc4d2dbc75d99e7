-- uses: receipt_state priced_lines
SELECT master_supplier_id, date_trunc('month', received_at_utc + INTERVAL 3 HOUR)::DATE AS month,
       count(*) AS receipts,
       sum(s.qty_received)::DECIMAL(28, 4) AS qty_received,
       sum(s.qty_rejected)::DECIMAL(28, 4) AS qty_rejected,
       sum(if(quality_status = 'partially_rejected', qty_accepted, 0))::DECIMAL(28, 4)
           AS qty_accepted_in_partials,
       sum(s.qty_rejected) / sum(s.qty_received) AS reject_rate
FROM receipt_state s JOIN priced_lines USING (order_id, line_no)
WHERE NOT is_cancelled
GROUP BY ALL
