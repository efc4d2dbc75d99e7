-- uses: otif_supplier_rank
SELECT reliability_class, count(*) AS suppliers, sum(deliveries_period)::BIGINT AS deliveries,
       sum(r.otif_lines)::BIGINT AS otif_lines, sum(r.otif_lines) / deliveries AS pooled_rate,
       avg(otif_rate) AS mean_rate, min(otif_rate) AS min_rate, max(otif_rate) AS max_rate
FROM otif_supplier_rank r GROUP BY 1
