-- uses: peer_fractions
SELECT item_id, unit AS uom_code, master_supplier_id, base_uom, our_lines,
       amount::DECIMAL(30, 2) AS amount_rub, quantity::DECIMAL(28, 4) AS qty_base,
       100 * a / q AS price, other_suppliers, 100 * n / d AS median_others
FROM peer_fractions WHERE NOT across_packs
