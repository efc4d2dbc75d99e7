-- uses: typed_lines typed_receipts
WITH lines AS (
    SELECT order_id, line_no, count(DISTINCT original) AS versions,
           count(*) - versions AS extra_copies,
           first(qty ORDER BY updated_at NULLS LAST, qty NULLS LAST) AS first_qty
    FROM typed_lines GROUP BY 1, 2 HAVING count(*) > 1
), received AS (
    SELECT order_id, line_no, sum(qty_received)::DECIMAL(28, 4) AS qty_received
    FROM typed_receipts GROUP BY ALL
)
SELECT *, ifnull(versions > 1 AND first_qty = qty_received, false) AS first_qty_received
FROM lines LEFT JOIN received USING (order_id, line_no)
