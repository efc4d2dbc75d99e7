-- uses: price_outliers
SELECT * EXCLUDE (across_packs, effect) FROM price_outliers WHERE NOT across_packs AND effect > 0
ORDER BY effect DESC, item_id, purchase_uom, supplier_id LIMIT 15
