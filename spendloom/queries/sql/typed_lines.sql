-- Every order-line row typed, with its original text.
-- uses: text_lines
SELECT order_id,
       try_cast(regexp_extract(line_no, '^\d{1,9}$') AS INT) AS line_no,
       item_id,
       try_cast(regexp_extract(COLUMNS(['qty', 'price', 'plan_price']), '^-?\d+(\.\d{1,4}0*)?$')
                AS DECIMAL(18, 4)),
       uom_code,
       try_cast(regexp_extract(planned_delivery_date, '^\d{4}-\d\d-\d\d$') AS DATE)
           AS planned_delivery_date,
       status,
       try_strptime(regexp_extract(updated_at, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                    '%Y-%m-%d %H:%M:%S') AS updated_at,
       text_lines AS original
FROM text_lines
