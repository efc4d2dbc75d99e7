-- Every receipt row typed. Moscow has been three hours ahead of UTC since 2014.
SELECT *, received_at_utc + INTERVAL 3 HOUR AS received_msk, received_msk::DATE AS received_date_msk
FROM (
    SELECT receipt_id,
           nullif(order_id, '') AS order_id,
           try_cast(regexp_extract(line_no, '^\d{1,9}$') AS INT) AS line_no,
           make_timestamp(epoch_us(try_cast(regexp_extract(received_at_utc,
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)))
               AS received_at_utc,
           try_cast(regexp_extract(qty_received, '^-?\d+(\.\d{1,4}0*)?$') AS DECIMAL(18, 4))
               AS qty_received,
           nullif(quality_status, '') AS quality_status,
           nullif(warehouse_code, '') AS warehouse_code
    FROM receipts
)
