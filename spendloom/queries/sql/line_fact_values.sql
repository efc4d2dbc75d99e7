-- The line fact without the surrogate key of the supplier, which may be any number.
-- uses: flagged_versions supplier_versions
WITH lines AS (
    SELECT *, (price::DECIMAL(38, 4) * fx_rate_to_rub * 10000000000)::HUGEINT AS scaled_price,
           (factor_to_base * 10000)::HUGEINT AS scaled_factor
    FROM flagged_versions WHERE superseded_at IS NULL
)
SELECT order_id, line_no, supplier_id, master_supplier_id,
       (SELECT max(valid_from) FROM supplier_versions s
        WHERE s.master_supplier_id = lines.master_supplier_id
          AND order_date BETWEEN valid_from AND valid_to) AS supplier_valid_from,
       item_id, ordered_at AS order_dttm_msk, order_date, order_type, delivery_city, currency,
       fx_rate_to_rub, uom_code, qty,
       if(dq_uom_incompatible, NULL, qty::DECIMAL(38, 4) * factor_to_base)::DECIMAL(18, 4)
           AS qty_base,
       price, plan_price, amount_rub,
       round(qty::DECIMAL(38, 4) * plan_price * fx_rate_to_rub, 2)::DECIMAL(20, 2)
           AS plan_amount_rub,
       (if(dq_uom_incompatible, NULL,
           sign(price) * ((2 * abs(scaled_price) + scaled_factor) // (2 * scaled_factor))
        )::BIGINT * 0.000001)::DECIMAL(18, 6) AS price_per_base_rub,
       planned_delivery_date, status, updated_at, version_no AS version_cnt, COLUMNS('^dq_')
FROM lines
