-- uses: rated_deliveries line_version_history
SELECT days::INT AS tolerance_days, count_partial, qty_basis, count(qty) AS line_count,
       count(*) FILTER (
           list_sum([r.qty FOR r IN got IF r.late <= days AND (
               r.status = 'accepted' OR count_partial AND r.status = 'partially_rejected')])
           >= if(qty_basis = 'first', first_qty, qty)) AS otif_lines,
       otif_lines / nullif(line_count, 0) AS otif_rate
FROM (FROM range(8) a(days), unnest([false, true]) b(count_partial),
           unnest(['latest', 'first']) c(qty_basis))
LEFT JOIN (
    SELECT d.*, v.qty AS first_qty
    FROM rated_deliveries d JOIN line_version_history v USING (order_id, line_no)
    WHERE version_no = 1
) ON true
GROUP BY 1, 2, 3
