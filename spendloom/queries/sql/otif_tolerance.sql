-- uses: otif_sensitivity
WITH rules AS (
    SELECT *, ((2000 * otif_lines + line_count) // nullif(2 * line_count, 0) * 0.1)::DECIMAL(5, 1)
                  AS pct
    FROM otif_sensitivity WHERE qty_basis = 'latest' AND tolerance_days <= 1
)
SELECT max(line_count) AS lines_denominator,
       max(pct) FILTER (NOT count_partial AND tolerance_days = 0) AS strict_tol0,
       max(pct) FILTER (NOT count_partial AND tolerance_days = 1) AS strict_tol1,
       max(pct) FILTER (count_partial AND tolerance_days = 0) AS lenient_tol0,
       max(pct) FILTER (count_partial AND tolerance_days = 1) AS lenient_tol1,
       max(otif_lines) FILTER (NOT count_partial) - min(otif_lines) AS lines_became_otif_strict,
       0::BIGINT AS lines_lost_otif_strict
FROM rules
