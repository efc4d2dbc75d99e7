-- The first arrival of each event, with the fields of both formats.
-- uses: message_fields legacy_events event_validation
SELECT * FROM (
    SELECT topic, arrived_at, e.* EXCLUDE (received_date_msk)
    FROM legacy_events e JOIN message_fields USING (partition_no, offset_no)
    WHERE topic = 'wms.receipts.v1'
    UNION ALL BY NAME
    SELECT topic, arrived_at, partition_no, offset_no, texts['event_id'] AS event_id,
           texts['event_type'] AS event_type, times['occurred_at'] AS received_at_utc,
           texts['receipt_id'] AS receipt_id, integers['receipt_version'] AS receipt_version,
           texts['warehouse_code'] AS warehouse_code, texts['order_id'] AS order_id,
           integers['line_no'] AS line_no, texts['item_id'] AS item_id,
           texts['uom_code'] AS uom_code, numbers['qty_received'] AS qty_received,
           numbers['qty_accepted'] AS qty_accepted, numbers['qty_rejected'] AS qty_rejected,
           texts['quality_status'] AS quality_status
    FROM event_validation JOIN message_fields USING (partition_no, offset_no)
    WHERE topic = 'wms.receipts.v2' AND is_valid
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY topic, event_id, CASE WHEN event_id IS NULL THEN
        (order_id, line_no, received_at_utc, qty_received, quality_status, warehouse_code) END
    ORDER BY arrived_at, partition_no, offset_no
)
