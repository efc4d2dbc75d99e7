-- uses: otif_value_weighted
SELECT *, max(abs(rank_shift)) OVER w AS class_max_shift,
       nullif(corr(rank_by_lines, rank_by_value) OVER w, 'NaN')::DECIMAL(15, 12)::DECIMAL(5, 4)
           AS class_rank_corr
FROM (
    SELECT DISTINCT master_supplier_id, a.reliability_class, a.rank_in_class AS rank_by_lines,
           b.rank_in_class AS rank_by_value, rank_by_lines - rank_by_value AS rank_shift
    FROM otif_supplier_rank a JOIN otif_value_weighted b USING (master_supplier_id)
)
WINDOW w AS (PARTITION BY reliability_class)
