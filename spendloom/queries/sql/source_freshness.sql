-- uses: typed_lines
WITH times(source, seen_at) AS (
    SELECT 'orders', updated_at FROM typed_lines
    UNION SELECT 'receipts', make_timestamp(epoch_us(arrived_at)) + INTERVAL 3 HOUR
        FROM wms_messages
), checks AS (
    SELECT source, checked_at,
           (SELECT max(seen_at) FROM times WHERE times.source = s.source AND seen_at <= checked_at)
               AS last_data_at
    FROM unnest(['orders', 'receipts']) s(source),
         range(TIMESTAMP '2026-08-01', TIMESTAMP '2026-08-21', INTERVAL 1 HOUR) h(checked_at)
)
SELECT *, ifnull(last_data_at < checked_at - to_hours(if(source = 'orders', 26, 3)), true)
          AND (source = 'orders' OR hour(checked_at) BETWEEN 8 AND 20) AS is_stale
FROM checks
