-- uses: rated_deliveries otif_mart
SELECT l.master_supplier_id, CASE
           WHEN len(got) = 0 THEN 'not_delivered'
           WHEN qty_received_total < qty_ordered THEN 'short'
           WHEN list_sum([r.qty FOR r IN got IF r.late <= 0 AND r.status != 'rejected'])
                >= qty_ordered THEN 'partial_reject'
           WHEN list_sum([r.qty FOR r IN got IF r.late <= 0]) >= qty_ordered THEN 'rejected'
           ELSE 'late' END AS reason,
       count(*) AS line_count, sum(amount_rub)::DECIMAL(30, 2) AS amount_rub
FROM rated_deliveries JOIN otif_mart USING (order_id, line_no)
JOIN priced_lines l USING (order_id, line_no)
WHERE NOT is_otif GROUP BY ALL
