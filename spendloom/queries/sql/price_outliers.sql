-- All prices more than 15% from their peers' median, in report form, with the unrounded effect.
-- uses: peer_fractions item_dimension supplier_versions
WITH names AS (
    SELECT master_supplier_id, arg_max(supplier_name, valid_from) AS supplier_name
    FROM supplier_versions WHERE DATE '2026-06-30' BETWEEN valid_from AND valid_to GROUP BY 1
)
SELECT item_id, item_name, p.category, master_supplier_id AS supplier_id, supplier_name,
       unit AS purchase_uom, p.base_uom,
       (sign(a) * ((20000 * abs(a) + q) // (2 * q))::BIGINT * 0.01)::DECIMAL(20, 2)
           AS our_price_rub_per_base,
       (((20000 * n + d) // (2 * d))::BIGINT * 0.01)::DECIMAL(20, 2) AS median_others_rub_per_base,
       our_lines, other_suppliers,
       (sign(excess) * ((2000 * abs(excess) + n * q) // (2 * n * q))::BIGINT * 0.1)::DECIMAL(18, 1)
           AS deviation_pct,
       amount::DECIMAL(28, 0) AS purchase_amount_rub,
       (sign(excess) * ((abs(excess) + 50 * d) // (100 * d)))::DECIMAL(28, 0) AS money_effect_rub,
       across_packs, excess / d AS effect
FROM peer_fractions p JOIN item_dimension USING (item_id) JOIN names USING (master_supplier_id)
WHERE n > 0 AND 100 * abs(excess) > 15 * n * q
