-- Last quarter's prices as exact fractions a / q, and the median of the others as n / d, in
-- kopecks per 0.0001 base unit. Every group appears by purchase unit and `across_packs`.
-- uses: priced_lines
WITH prices AS (
    SELECT across_packs, item_id, if(across_packs, base_uom, uom_code) AS unit, master_supplier_id,
           base_uom, category, count(*) AS our_lines, sum(amount_rub) AS amount,
           sum(qty::DECIMAL(38, 4) * factor_to_base) AS quantity,
           (amount * 100)::HUGEINT AS a, (quantity * 10000)::HUGEINT AS q
    FROM priced_lines, unnest([false, true]) t(across_packs)
    WHERE status = 'active' AND currency != 'CNY'
      AND order_date BETWEEN '2026-04-01' AND '2026-06-30'
    GROUP BY 1, 2, 3, 4, 5, 6
), compared AS (
    SELECT p.*, list({a: o.a, q: o.q} ORDER BY o.a / o.q) AS others
    FROM prices p JOIN prices o USING (across_packs, item_id, unit)
    WHERE o.master_supplier_id != p.master_supplier_id
    GROUP BY ALL
)
SELECT * EXCLUDE (others), len(others) AS other_suppliers,
       others[(len(others) + 1) // 2] AS low, others[len(others) // 2 + 1] AS high,
       low['a'] * high['q'] + high['a'] * low['q'] AS n, 2 * low['q'] * high['q'] AS d,
       a * d - n * q AS excess
FROM compared WHERE len(others) >= 2
