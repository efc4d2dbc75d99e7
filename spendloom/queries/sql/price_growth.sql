-- uses: price_mart
WITH quarters AS (
    SELECT item_id, uom_code, master_supplier_id, date_trunc('quarter', month)::DATE AS quarter,
           sum(qty_base) AS quantity, (sum(amount_rub) * 100)::HUGEINT AS a,
           (quantity * 10000)::HUGEINT AS q,
           (((2000000 * a + q) // (2 * q))::BIGINT * 0.0001)::DECIMAL(28, 4) AS price
    FROM price_mart WHERE month < '2026-07-01' GROUP BY 1, 2, 3, 4
)
SELECT item_id, uom_code, master_supplier_id, b.quarter, a.price AS previous_price, b.price,
       b.price / a.price AS price_ratio, b.quantity::DECIMAL(28, 4) AS qty_base
FROM quarters a JOIN quarters b USING (item_id, uom_code, master_supplier_id)
WHERE b.quarter = a.quarter + INTERVAL 3 MONTH AND a.price > 0 AND b.price > a.price
