-- uses: valid_receipts priced_lines
SELECT *, avg(lead_days) FILTER (NOT is_negative) OVER (PARTITION BY master_supplier_id)
              AS supplier_avg_days
FROM (
    SELECT order_id, line_no, master_supplier_id, order_date,
           max(received_date_msk) AS last_receipt_date,
           (last_receipt_date - order_date)::INT AS lead_days, lead_days < 0 AS is_negative
    FROM priced_lines JOIN valid_receipts USING (order_id, line_no)
    WHERE status = 'active' AND received_date_msk <= '2026-08-12'
    GROUP BY 1, 2, 3, 4
)
