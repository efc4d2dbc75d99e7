-- uses: valid_receipts receipt_state
SELECT receipt_id, order_id, line_no, received_at_utc, received_date_msk, qty_received,
       quality_status, warehouse_code, 'history_only' AS seam
FROM valid_receipts ANTI JOIN receipt_state USING (receipt_id)
UNION ALL
SELECT receipt_id, s.order_id, s.line_no, s.received_at_utc,
       (s.received_at_utc + INTERVAL 3 HOUR)::DATE AS live_date,
       s.qty_received, s.quality_status, s.warehouse_code,
       CASE WHEN h.order_id IS NULL THEN 'live_only'
            WHEN is_cancelled THEN 'cancelled'
            WHEN live_date != h.received_date_msk THEN 'date_differs'
            WHEN (s.order_id, s.line_no, s.qty_received, s.quality_status)
              != (h.order_id, h.line_no, h.qty_received, h.quality_status) THEN 'value_differs'
            ELSE 'same' END
FROM receipt_state s LEFT JOIN valid_receipts h USING (receipt_id)
