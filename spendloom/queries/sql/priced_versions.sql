-- Every line version that would be in the fact while it is the newest one.
-- uses: line_version_history typed_headers supplier_master_map item_dimension unit_dimension
-- uses: daily_rates
SELECT v.*, h.* EXCLUDE (order_id), m.master_supplier_id, u.base_uom, u.factor_to_base,
       i.category, i.is_in_catalog, i.base_uom AS card_base_uom, r.rate_to_rub AS fx_rate_to_rub,
       v.qty::DECIMAL(38, 4) * v.price AS order_value,
       round(order_value * r.rate_to_rub, 2)::DECIMAL(20, 2) AS amount_rub
FROM line_version_history v, typed_headers h, supplier_master_map m, item_dimension i,
     unit_dimension u, daily_rates r
WHERE h.order_id = v.order_id AND m.supplier_id = h.supplier_id AND i.item_id = v.item_id
  AND u.uom_code = v.uom_code AND r.currency = h.currency AND r.rate_date = h.order_date
