-- uses: priced_lines
SELECT category, master_supplier_id, count(*) AS line_count,
       sum(amount_rub)::DECIMAL(30, 2) AS amount_rub
FROM priced_lines WHERE status = 'active' AND order_date BETWEEN '2025-08-01' AND '2026-07-31'
GROUP BY ALL
