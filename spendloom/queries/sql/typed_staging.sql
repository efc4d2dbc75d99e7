WITH cells(table_name, column_name, raw_value) AS (
    SELECT 'po_lines', * FROM (UNPIVOT po_lines ON COLUMNS(*))
    UNION ALL SELECT 'po_headers', * FROM (UNPIVOT po_headers ON COLUMNS(*))
    UNION ALL SELECT 'receipts', * FROM (UNPIVOT receipts ON COLUMNS(*))
    UNION ALL SELECT 'supplier_cards', * FROM (UNPIVOT supplier_cards ON COLUMNS(*))
    UNION ALL SELECT 'uom', * FROM (UNPIVOT uom ON COLUMNS(*))
    UNION ALL SELECT 'fx_rates', * FROM (UNPIVOT fx_rates ON COLUMNS(*))
)
SELECT *, count(*) AS row_count
FROM cells
WHERE raw_value != '' AND CASE
    WHEN column_name = 'line_no' THEN NOT regexp_full_match(raw_value, '\d{1,9}')
    WHEN column_name IN ('qty', 'price', 'plan_price', 'qty_received', 'factor_to_base') THEN
        try_cast(regexp_extract(raw_value, '^-?\d+(\.\d{1,4}0*)?$') AS DECIMAL(18, 4)) IS NULL
    WHEN column_name = 'rate_to_rub' THEN
        try_cast(regexp_extract(raw_value, '^-?\d+(\.\d{1,6}0*)?$') AS DECIMAL(18, 6)) IS NULL
    WHEN column_name IN ('planned_delivery_date', 'valid_from', 'valid_to', 'rate_date') THEN
        try_cast(raw_value AS DATE)::VARCHAR IS DISTINCT FROM raw_value
    WHEN column_name IN ('order_dttm_msk', 'updated_at') THEN
        try_cast(raw_value AS TIMESTAMP_S)::VARCHAR IS DISTINCT FROM raw_value
    WHEN column_name = 'received_at_utc' THEN
        try_cast(regexp_extract(raw_value,
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ) IS NULL
    END
GROUP BY ALL
