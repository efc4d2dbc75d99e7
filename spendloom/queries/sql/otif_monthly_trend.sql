-- uses: supplier_months
SELECT master_supplier_id, month, n AS deliveries, on_time_rate, in_full_rate,
       k / nullif(n, 0) AS otif_rate,
       otif_rate - lag(otif_rate) OVER (PARTITION BY master_supplier_id ORDER BY month)
           AS otif_delta
FROM supplier_months
