-- uses: receipt_state latest_lines unit_dimension
SELECT receipt_id, order_id, line_no, l.item_id AS ordered_item_id, s.item_id AS received_item_id,
       l.uom_code AS ordered_uom, s.uom_code AS received_uom,
       l.item_id != s.item_id AS item_differs, l.uom_code != s.uom_code AS unit_differs,
       CASE WHEN a.base_uom = b.base_uom THEN
           (qty_received::DECIMAL(38, 4) * b.factor_to_base / a.factor_to_base)::DECIMAL(38, 10)
       END::DECIMAL(28, 4) AS qty_in_line_unit
FROM receipt_state s JOIN latest_lines l USING (order_id, line_no)
LEFT JOIN unit_dimension a ON a.uom_code = l.uom_code
LEFT JOIN unit_dimension b ON b.uom_code = s.uom_code
WHERE NOT is_cancelled AND (item_differs OR unit_differs)
