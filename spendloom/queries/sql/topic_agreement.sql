-- uses: first_arrivals
SELECT event_id, (least(a.arrived_at, b.arrived_at) + INTERVAL 3 HOUR)::DATE AS first_seen_on,
       CASE WHEN b.topic IS NULL THEN 'v1_only' WHEN a.topic IS NULL THEN 'v2_only'
            WHEN a.order_id = b.order_id AND a.line_no = b.line_no
             AND a.received_at_utc = b.received_at_utc AND a.qty_received = b.qty_received
             AND a.quality_status = b.quality_status AND a.warehouse_code = b.warehouse_code
            THEN 'same' ELSE 'differs' END AS outcome,
       a.qty_received AS v1_qty, b.qty_received AS v2_qty
FROM (FROM first_arrivals WHERE topic = 'wms.receipts.v1' AND event_id IS NOT NULL) a
FULL JOIN (FROM first_arrivals WHERE event_type = 'receipt.created') b USING (event_id)
WHERE first_seen_on BETWEEN '2026-07-01' AND '2026-07-14'
