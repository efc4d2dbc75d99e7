-- uses: message_fields
WITH checked AS (
    SELECT *, MAP {
        'event_id': regexp_full_match(texts['event_id'],
            '(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'),
        'event_type':
            texts['event_type'] IN ('receipt.created', 'receipt.corrected', 'receipt.cancelled'),
        'occurred_at': times['occurred_at'] IS NOT NULL,
        'produced_at': times['produced_at'] IS NOT NULL,
        'receipt_id': texts['receipt_id'] IS NOT NULL,
        'item_id': texts['item_id'] IS NOT NULL,
        'uom_code': texts['uom_code'] IS NOT NULL,
        'warehouse_code': regexp_full_match(texts['warehouse_code'], 'WH-\d\d'),
        'order_id': regexp_full_match(texts['order_id'], 'PO\d+'),
        'quality_status': texts['quality_status'] IN ('accepted', 'partially_rejected', 'rejected'),
        'schema_version': integers['schema_version'] = 2,
        'receipt_version': integers['receipt_version'] >= 1,
        'line_no': integers['line_no'] >= 1,
        'qty_received': numbers['qty_received'] > 0,
        'qty_accepted': numbers['qty_accepted'] >= 0,
        'qty_rejected': numbers['qty_rejected'] >= 0
    } AS passes,
    [p.key FOR p IN map_entries(passes) IF p.value IS NOT TRUE] || if(
        passes['qty_received'] AND passes['qty_accepted'] AND passes['qty_rejected']
        AND numbers['qty_accepted'] + numbers['qty_rejected'] != numbers['qty_received'],
        ['qty_sum'], []) AS failed
    FROM message_fields WHERE topic = 'wms.receipts.v2'
)
SELECT partition_no, offset_no, len(failed) = 0 AS is_valid,
       if(is_json, coalesce(array_to_string(list_sort(failed), ','), ''), 'json') AS errors
FROM checked
