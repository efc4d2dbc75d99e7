-- uses: contract_prices priced_lines
SELECT order_id, line_no, l.master_supplier_id, l.item_id, contract_id, l.price,
       c.price AS contract_price, l.price > c.price AS is_above_contract,
       (qty::DECIMAL(38, 4) * (l.price - c.price) * fx_rate_to_rub)::DECIMAL(20, 2) AS excess_rub
FROM contract_prices c JOIN supplier_master_map USING (supplier_id)
JOIN priced_lines l USING (master_supplier_id, item_id, uom_code, currency)
WHERE status = 'active' AND c.price > 0 AND order_date BETWEEN valid_from AND valid_to
QUALIFY 1 = row_number() OVER (PARTITION BY order_id, line_no
                               ORDER BY valid_from DESC, c.price, contract_id, entry_no)
