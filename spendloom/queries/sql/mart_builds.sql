-- The OTIF mart as several builds see it. Each has its as-of date and sees the line rows and the
-- messages from before its two limits.
-- uses: priced_versions valid_receipts first_arrivals
WITH builds(build, as_of_date, lines_before, messages_before) AS (VALUES
    ('full', DATE '2026-08-12', TIMESTAMP 'infinity', TIMESTAMP '-infinity'),
    ('last_week', '2026-08-05', '2026-08-06', '-infinity'),
    ('this_week', '2026-08-12', '2026-08-13', '-infinity'),
    ('tonight', '2026-08-11', '2026-08-12 02:00:01', '-infinity'),
    ('live', '2026-08-19', 'infinity', 'infinity'),
    ('closed', '2026-07-31', '2026-08-01', '2026-07-31 21:00:00'),
    ('reopened', '2026-07-31', 'infinity', 'infinity')
), receipt_versions AS (
    SELECT *, 0 AS receipt_version FROM valid_receipts
    UNION ALL BY NAME
    SELECT *, (received_at_utc + INTERVAL 3 HOUR)::DATE AS received_date_msk
    FROM first_arrivals WHERE topic = 'wms.receipts.v2'
), counted AS (
    SELECT build, order_id, line_no, received_date_msk AS day, qty_received AS received,
           if(quality_status = 'accepted', qty_received, 0) AS accepted
    FROM builds JOIN receipt_versions ON coalesce(arrived_at < messages_before, true)
    QUALIFY event_type IS DISTINCT FROM 'receipt.cancelled' AND day <= as_of_date
        AND 1 = row_number() OVER (
            PARTITION BY build, receipt_id
            ORDER BY receipt_version DESC, arrived_at, partition_no, offset_no)
)
SELECT build, order_id, line_no, master_supplier_id, planned_delivery_date, qty AS qty_ordered,
       sum(if(day <= planned_delivery_date, accepted, 0))::DECIMAL(18, 4) AS qty_accepted_on_time,
       sum(ifnull(received, 0))::DECIMAL(18, 4) AS qty_received_total,
       min(day) AS first_receipt_date, max(day) AS last_receipt_date,
       count(day) > 0 AS is_delivered,
       bool_and(ifnull(day <= planned_delivery_date, false)) AS is_on_time,
       sum(ifnull(accepted, 0)) >= qty AS is_in_full,
       qty_accepted_on_time >= qty AS is_otif,
       as_of_date
FROM builds
JOIN priced_versions ON updated_at < lines_before AND ifnull(superseded_at >= lines_before, true)
LEFT JOIN counted USING (build, order_id, line_no)
WHERE status = 'active' AND planned_delivery_date <= as_of_date
GROUP BY build, order_id, line_no, master_supplier_id, planned_delivery_date, qty, as_of_date
