-- The measures of the supplier scorecard, without score and class.
-- uses: otif_mart priced_lines lead_time closed_months
WITH rejects AS (
    SELECT order_id, line_no, sum(qty_received) AS rejected FROM valid_receipts
    WHERE quality_status = 'rejected' AND received_date_msk <= '2026-08-12' GROUP BY ALL
)
SELECT m.master_supplier_id, month, count(*) AS deliveries, avg(is_otif::INT) AS otif_rate,
       sum(ifnull(rejected, 0)) / nullif(sum(qty_received_total), 0) AS reject_rate,
       stddev_samp(lead_days) FILTER (NOT is_negative) AS lead_time_stddev,
       sum(if(is_otif, 0, amount_rub)) / nullif(sum(amount_rub), 0) AS value_at_risk_share
FROM otif_mart m JOIN priced_lines USING (order_id, line_no)
LEFT JOIN rejects USING (order_id, line_no) LEFT JOIN lead_time USING (order_id, line_no)
JOIN closed_months ON datediff('month', m.planned_delivery_date, month) BETWEEN 0 AND 11
WHERE month >= '2025-01-01'
GROUP BY 1, 2 HAVING deliveries >= 20
