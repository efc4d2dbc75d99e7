-- uses: first_arrivals
SELECT topic, partition_no, offset_no, arrived_at, event_id, order_id, line_no, received_at_utc,
       qty_received, quality_status, warehouse_code
FROM first_arrivals
