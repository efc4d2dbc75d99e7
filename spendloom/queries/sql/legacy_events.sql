-- uses: message_fields
SELECT * FROM (
    SELECT partition_no, offset_no, nullif(texts['event_id'], '') AS event_id,
           texts['order'] AS order_id, integers['line'] AS line_no, times['ts'] AS received_at_utc,
           (received_at_utc + INTERVAL 3 HOUR)::DATE AS received_date_msk,
           numbers['qty'] AS qty_received, texts['status'] AS quality_status,
           texts['warehouse'] AS warehouse_code
    FROM message_fields WHERE topic = 'wms.receipts.v1'
)
WHERE order_id != '' AND warehouse_code != '' AND line_no >= 1 AND qty_received > 0
  AND received_at_utc IS NOT NULL
  AND quality_status IN ('accepted', 'partially_rejected', 'rejected')
