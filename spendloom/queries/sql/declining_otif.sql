-- uses: otif_supplier_rank otif_monthly_trend
SELECT master_supplier_id, supplier_name,
       datediff('month', max(month) FILTER ((otif_delta < 0) IS NOT TRUE), max(month))::INT
           AS falling_months,
       falling_months >= 2 AS is_warning,
       list(t.otif_rate ORDER BY month DESC)[falling_months + 1] AS start_rate,
       last(t.otif_rate ORDER BY month) AS last_rate,
       last(deliveries ORDER BY month) AS last_deliveries
FROM otif_supplier_rank JOIN otif_monthly_trend t USING (master_supplier_id)
GROUP BY 1, 2 HAVING falling_months > 0
