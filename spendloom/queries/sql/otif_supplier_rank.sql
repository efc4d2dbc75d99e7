-- uses: otif_mart supplier_versions
WITH rates AS (
    SELECT master_supplier_id, count(*) AS n, count(*) FILTER (is_otif) AS k, k / n AS p
    FROM otif_mart WHERE planned_delivery_date BETWEEN '2026-02-01' AND '2026-07-31'
    GROUP BY 1 HAVING n >= 20
), versions AS (
    FROM supplier_versions WHERE DATE '2026-07-31' BETWEEN valid_from AND valid_to
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY master_supplier_id)
)
SELECT master_supplier_id, supplier_name, reliability_class, n AS deliveries_period,
       k AS otif_lines, p AS otif_rate,
       -- The lower root of (p - x)² = z² x (1 - x) / n, in the form that is exactly 0 at p = 0.
       2 * k * p / (2 * k + 3.8416 + 1.96 * sqrt(3.8416 + 4 * k * (1 - p))) AS otif_ci_low,
       rank() OVER (PARTITION BY reliability_class ORDER BY p DESC)::INT AS rank_in_class,
       count(*) OVER (PARTITION BY reliability_class) AS suppliers_in_class
FROM rates JOIN versions USING (master_supplier_id)
