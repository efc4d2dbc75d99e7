-- uses: priced_versions typed_cards
SELECT *,
       NOT is_in_catalog AS dq_item_unknown,
       card_base_uom IS DISTINCT FROM base_uom AS dq_uom_incompatible,
       currency = 'CNY' AS dq_fx_suspect,
       (SELECT count(*) FROM typed_cards c
        WHERE c.supplier_id = v.supplier_id AND c.valid_from <= order_date
          AND order_date <= c.valid_to) = 0 AS dq_supplier_scd_gap
FROM priced_versions v
