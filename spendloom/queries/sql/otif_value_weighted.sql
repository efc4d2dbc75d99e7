-- uses: otif_supplier_rank supplier_months
SELECT *, rank() OVER (PARTITION BY reliability_class, month ORDER BY period_rate DESC)::INT
              AS rank_in_class
FROM (
    SELECT master_supplier_id, month, reliability_class, amount::DECIMAL(30, 2) AS amount_rub,
           otif_amount::DECIMAL(30, 2) AS otif_amount_rub,
           otif_amount / nullif(amount, 0) AS month_rate,
           sum(otif_amount) OVER w / nullif(sum(amount) OVER w, 0) AS period_rate
    FROM otif_supplier_rank JOIN supplier_months USING (master_supplier_id)
    WHERE month >= '2026-02-01'
    WINDOW w AS (PARTITION BY master_supplier_id)
)
