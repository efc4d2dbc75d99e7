-- uses: otif_supplier_rank supplier_months
WITH months AS (
    SELECT *, k * lag(n) OVER w - lag(k) OVER w * n AS rise, nullif(n * lag(n) OVER w, 0) AS base
    FROM supplier_months WHERE month >= '2026-02-01'
    WINDOW w AS (PARTITION BY master_supplier_id ORDER BY month)
)
SELECT reliability_class, rank_in_class, suppliers_in_class, master_supplier_id, supplier_name,
       deliveries_period,
       ((2000 * otif_lines + deliveries_period) // (2 * deliveries_period) * 0.1)::DECIMAL(5, 1)
           AS otif_period_pct,
       (100 * otif_ci_low)::DECIMAL(5, 1) AS otif_ci_low_pct,
       strftime(month, '%Y-%m') AS month, n AS deliveries_month,
       ((2000 * k + n) // nullif(2 * n, 0) * 0.1)::DECIMAL(5, 1) AS otif_month_pct,
       (sign(rise) * ((2000 * abs(rise) + base) // (2 * base)) * 0.1)::DECIMAL(5, 1) AS mom_delta_pp
FROM otif_supplier_rank JOIN months USING (master_supplier_id)
