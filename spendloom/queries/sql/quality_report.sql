-- uses: duplicate_suppliers repeated_lines unknown_items timezone_shifts order_defects
-- uses: currency_ratios unit_profile receipt_defects price_dispersion
WITH counts(check_id, metric, value) AS (
    SELECT 'D1', 'n', count(DISTINCT inn) FROM duplicate_suppliers
    UNION ALL SELECT 'D2', 'n', sum(extra_copies) FROM repeated_lines
    UNION ALL SELECT 'D3', 'n', count(*) FROM repeated_lines WHERE versions > 1
    UNION ALL SELECT 'D3b', 'n', count(*) FROM repeated_lines WHERE first_qty_received
    UNION ALL SELECT 'D4', 'items', count(*) FROM unknown_items
    UNION ALL SELECT 'D4', 'rows', sum(raw_rows) FROM unknown_items
    UNION ALL SELECT 'D5', 'shifted', sum(shifted) FROM timezone_shifts
    UNION ALL SELECT 'D5', 'flipped', sum(flipped) FROM timezone_shifts
    UNION ALL SELECT 'D6', 'n', count(*) FROM order_defects WHERE no_quote
    UNION ALL SELECT 'D8', 'n', sum(incompatible_lines) FROM unit_profile
    UNION ALL SELECT 'D10', 'n', sum(copies) FROM receipt_defects WHERE on_cancelled_line
    UNION ALL SELECT 'D11', 'n', sum(copies) FROM receipt_defects WHERE before_order
    UNION ALL SELECT 'D12', 'n', count(*) FROM typed_items WHERE category != category_reported
    UNION ALL SELECT 'D13', 'n', count(*) FROM order_defects WHERE outside_validity
    UNION ALL SELECT 'D14', 'n', sum(copies) FROM receipt_defects WHERE partly_rejected
    UNION ALL SELECT 'D15', 'receipts', sum(copies) FROM receipt_defects WHERE after_as_of
    UNION ALL SELECT 'D15', 'lines', count(DISTINCT original) FROM typed_lines
        WHERE updated_at >= '2026-08-13'
    UNION ALL SELECT 'D17', 'n', count(*) FROM order_defects WHERE no_lines
    UNION ALL SELECT 'D17', 'total', count(*) FROM po_headers
)
SELECT *, CASE WHEN (check_id, metric) = ('D15', 'lines')
               THEN (SELECT max(updated_at) FROM typed_lines) END AS latest_update
FROM (
    SELECT check_id, metric, ifnull(value, 0)::DOUBLE AS value FROM counts
    UNION ALL SELECT 'D7', currency, median_ratio FROM currency_ratios
    UNION ALL SELECT 'D8b', 'pct', 100 * sum(fractional_rows) / nullif(sum(raw_rows), 0)
        FROM unit_profile WHERE base_uom = 'PCS'
    UNION ALL SELECT 'D9', uom_code, median_price_rub FROM unit_profile
    UNION ALL SELECT 'D16', 'cv_within_item', cv_within_item FROM price_dispersion
    UNION ALL SELECT 'D16', 'cv_overall', cv_overall FROM price_dispersion
)
