-- uses: otif_mart valid_receipts priced_lines
WITH active AS (FROM priced_lines WHERE status = 'active'),
     naive AS (FROM active LEFT JOIN valid_receipts USING (order_id, line_no))
SELECT count(*) AS line_count,
       ifnull(sum(a.amount_rub), 0)::DECIMAL(30, 2) AS amount_rub,
       ifnull(sum(a.amount_rub), 0)::DECIMAL(30, 2) AS line_grain_amount_rub,
       (SELECT count(*) FROM naive) AS naive_rows,
       (SELECT ifnull(sum(amount_rub), 0) FROM naive)::DECIMAL(30, 2) AS naive_amount_rub,
       (SELECT ifnull(max(n), 0)
        FROM (SELECT count(receipt_id) AS n FROM naive GROUP BY order_id, line_no)) AS max_receipts,
       ifnull(sum(qty) FILTER (planned_delivery_date <= '2026-08-12'), 0)::DECIMAL(28, 4)
           AS due_qty,
       (SELECT ifnull(sum(qty_ordered), 0) FROM otif_mart)::DECIMAL(28, 4) AS mart_qty
FROM active a
