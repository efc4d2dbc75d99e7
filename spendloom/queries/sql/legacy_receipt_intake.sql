-- uses: first_arrivals latest_lines
SELECT partition_no, offset_no, event_id, order_id, line_no, received_at_utc,
       (received_at_utc + INTERVAL 3 HOUR)::DATE AS received_date_msk,
       qty_received, quality_status, warehouse_code,
       CASE WHEN qty IS NULL THEN 'parked'
            WHEN 1.5 * qty < sum(qty_received) OVER (
                PARTITION BY order_id, line_no
                ORDER BY received_at_utc, arrived_at, partition_no, offset_no) THEN 'held'
            ELSE 'applied' END AS outcome
FROM first_arrivals LEFT JOIN latest_lines USING (order_id, line_no)
WHERE topic = 'wms.receipts.v1'
