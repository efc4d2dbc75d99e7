-- uses: valid_receipts priced_lines
SELECT master_supplier_id, date_trunc('month', received_date_msk)::DATE AS month,
       count(*) AS receipts, sum(r.qty_received)::DECIMAL(28, 4) AS qty_received,
       sum(if(quality_status = 'rejected', r.qty_received, 0))::DECIMAL(28, 4) AS qty_rejected,
       sum(if(quality_status = 'partially_rejected', r.qty_received, 0))::DECIMAL(28, 4)
           AS qty_partially_rejected,
       qty_rejected / sum(r.qty_received) AS reject_rate,
       qty_partially_rejected / sum(r.qty_received) AS partial_rate
FROM valid_receipts r JOIN priced_lines USING (order_id, line_no)
GROUP BY 1, 2
