-- uses: typed_items typed_lines
SELECT i.*, u.base_uom, true AS is_in_catalog
FROM typed_items i JOIN uom u USING (uom_code)
WHERE item_id IS NOT NULL AND item_name IS NOT NULL AND category IS NOT NULL
UNION
SELECT item_id, 'Позиция ' || item_id || ' (нет в справочнике)', '(нет в справочнике)',
       NULL, NULL, NULL, false
FROM typed_lines ANTI JOIN typed_items USING (item_id)
WHERE item_id IS NOT NULL
