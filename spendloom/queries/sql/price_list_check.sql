-- Needs one more table, `offers`, with the rows that the extraction stored.
-- uses: priced_lines supplier_master_map daily_rates
SELECT order_id, line_no, l.master_supplier_id, l.item_id, sheet_id, row_no,
       round(l.price::DECIMAL(38, 4) * fx_rate_to_rub, 4)::DECIMAL(24, 4) AS price_rub,
       round(o.price::DECIMAL(38, 4) * rate_to_rub, 4)::DECIMAL(24, 4) AS list_price_rub,
       l.price::DECIMAL(38, 4) * fx_rate_to_rub > o.price::DECIMAL(38, 4) * rate_to_rub
           AS is_above_list,
       round(order_value * fx_rate_to_rub - qty::DECIMAL(38, 4) * o.price * rate_to_rub, 2)
           ::DECIMAL(30, 2) AS excess_rub
FROM priced_lines l, supplier_master_map m, offers o, daily_rates r
WHERE status = 'active' AND l.currency != 'CNY' AND problem IS NULL AND NOT needs_review
  AND m.master_supplier_id = l.master_supplier_id AND o.supplier_id = m.supplier_id
  AND matched_item_id = l.item_id AND o.uom_code = l.uom_code
  AND order_date BETWEEN valid_from AND valid_to
  AND r.currency = o.currency AND rate_date = order_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, line_no
    ORDER BY valid_from DESC, received_on DESC, sheet_id DESC, row_no DESC)
