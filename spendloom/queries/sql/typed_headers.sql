-- Every order header typed, with its date.
SELECT nullif(COLUMNS(* EXCLUDE (order_dttm_msk)), ''),
       try_strptime(regexp_extract(order_dttm_msk, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                    '%Y-%m-%d %H:%M:%S') AS ordered_at,
       ordered_at::DATE AS order_date
FROM po_headers
