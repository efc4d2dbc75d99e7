-- uses: tender_lots priced_lines
SELECT tender_id, lot_id, order_id, item_id, winner_inn, l.master_supplier_id, inn AS used_inn,
       count(line_no) AS line_count, ifnull(sum(amount_rub), 0)::DECIMAL(30, 2) AS amount_rub,
       CASE WHEN order_id IS NULL THEN 'not_ordered' WHEN line_count = 0 THEN 'no_active_line'
            WHEN inn IS NULL THEN 'unknown_inn' WHEN inn = winner_inn THEN 'winner_used'
            ELSE 'other_supplier' END AS outcome
FROM tender_lots LEFT JOIN (FROM priced_lines WHERE status = 'active') l USING (order_id, item_id)
LEFT JOIN supplier_master_map m ON m.supplier_id = l.master_supplier_id
WHERE winner_inn IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
