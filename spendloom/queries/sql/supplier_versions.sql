-- The supplier dimension without its surrogate key, which may be any number.
-- uses: usable_cards supplier_master_map
SELECT * RENAME (supplier_id AS master_supplier_id) FROM usable_cards
WHERE supplier_id IN (SELECT master_supplier_id FROM supplier_master_map)
