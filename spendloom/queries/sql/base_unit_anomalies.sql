-- uses: price_outliers
SELECT * EXCLUDE (across_packs, effect) FROM price_outliers WHERE across_packs
ORDER BY abs(effect) DESC, item_id, purchase_uom, supplier_id LIMIT 15
