-- uses: received_values
WITH documents AS (
    SELECT order_id, line_no, sum(if(doc_type = 'invoice', amount, 0)) AS invoices,
           sum(if(doc_type = 'payment', amount, 0)) AS payments
    FROM (SELECT DISTINCT * FROM finance_docs)
    WHERE order_id IS NOT NULL AND line_no IS NOT NULL AND doc_type IN ('invoice', 'payment')
    GROUP BY ALL
), goods AS (
    SELECT order_id, line_no, sum(qty_received::DECIMAL(38, 4) * price) AS kept
    FROM received_values GROUP BY ALL
)
SELECT order_id, line_no, status IS NOT NULL AS line_known,
       if(status = 'active', order_value, 0)::DECIMAL(30, 2) AS ordered,
       ifnull(kept, 0)::DECIMAL(30, 2) AS received,
       ifnull(invoices, 0)::DECIMAL(30, 2) AS invoiced,
       ifnull(payments, 0)::DECIMAL(30, 2) AS paid,
       (received - ordered)::DECIMAL(30, 2) AS delivery_gap,
       (invoiced - received)::DECIMAL(30, 2) AS invoice_gap,
       (paid - invoiced)::DECIMAL(30, 2) AS payment_gap,
       line_known AND delivery_gap = 0 AND invoice_gap = 0 AND payment_gap = 0 AS is_matched
FROM priced_lines LEFT JOIN goods USING (order_id, line_no)
FULL JOIN documents USING (order_id, line_no)
WHERE year(order_date) = 2025 OR invoices IS NOT NULL
