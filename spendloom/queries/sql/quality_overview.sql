-- uses: typed_lines typed_cards orphan_receipts
WITH checks AS (
    SELECT day::DATE AS checked_on, day + INTERVAL 510 MINUTE AS checked_at
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-08-20', INTERVAL 1 DAY) days(day)
), arrivals AS (
    SELECT make_timestamp(epoch_us(arrived_at)) + INTERVAL 3 HOUR AS arrived FROM wms_messages
), figures(checked_on, indicator, value) AS (
    SELECT checked_on, 'orders_age_minutes', date_sub('minute', updated_at, checked_at)
    FROM checks ASOF LEFT JOIN typed_lines ON checked_at >= updated_at
    UNION ALL SELECT checked_on, 'receipts_age_minutes', date_sub('minute', arrived, checked_at)
    FROM checks ASOF LEFT JOIN arrivals ON checked_at >= arrived
    UNION ALL SELECT checked_on, 'parked_events', (
        SELECT count(*) FROM orphan_receipts
        WHERE arrived_at + INTERVAL 3 HOUR <= checked_at AND ifnull(released_on > checked_on, true))
    FROM checks
    UNION ALL SELECT checked_on, 'unknown_items', (
        SELECT count(DISTINCT item_id) FROM (FROM typed_lines ANTI JOIN item_cards USING (item_id))
        WHERE updated_at <= checked_at)
    FROM checks
    UNION ALL SELECT checked_on, 'duplicate_tax_ids', (
        SELECT count(DISTINCT inn) FROM typed_cards a JOIN typed_cards b USING (inn)
        WHERE a.supplier_id != b.supplier_id
          AND a.valid_from <= checked_on AND b.valid_from <= checked_on)
    FROM checks
)
SELECT now.*, now.value - earlier.value AS week_change
FROM figures now LEFT JOIN figures earlier
    ON earlier.indicator = now.indicator AND earlier.checked_on = now.checked_on - 7
