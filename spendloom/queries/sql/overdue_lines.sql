-- uses: otif_mart priced_lines supplier_versions
SELECT order_id, line_no, l.master_supplier_id,
       (SELECT arg_max(supplier_name, valid_from) FROM supplier_versions s
        WHERE s.master_supplier_id = l.master_supplier_id
          AND as_of_date BETWEEN valid_from AND valid_to) AS supplier_name,
       item_id, l.planned_delivery_date,
       (as_of_date - l.planned_delivery_date)::INT AS days_overdue, amount_rub
FROM otif_mart JOIN priced_lines l USING (order_id, line_no)
WHERE days_overdue > 0 AND NOT is_delivered
