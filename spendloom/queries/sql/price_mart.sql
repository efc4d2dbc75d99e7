-- uses: priced_lines
SELECT item_id, uom_code, master_supplier_id, date_trunc('month', order_date)::DATE AS month,
       base_uom, count(*) AS line_count, sum(l.amount_rub)::DECIMAL(30, 2) AS amount_rub,
       sum(qty::DECIMAL(38, 4) * factor_to_base)::DECIMAL(28, 4) AS qty_base,
       sum(l.amount_rub) / qty_base AS price_per_base_rub
FROM priced_lines l WHERE status = 'active' AND currency != 'CNY'
GROUP BY 1, 2, 3, 4, 5
