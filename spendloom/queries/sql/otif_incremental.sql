-- uses: mart_builds
SELECT * EXCLUDE (build),
       CASE WHEN count(*) OVER (PARTITION BY order_id, line_no) = 1 THEN 'inserted'
            WHEN count(*) OVER (
                PARTITION BY order_id, line_no, master_supplier_id, planned_delivery_date,
                    qty_ordered, qty_accepted_on_time, qty_received_total, first_receipt_date,
                    last_receipt_date, is_delivered, is_on_time, is_in_full, is_otif
            ) = 1 THEN 'updated'
            ELSE 'unchanged' END AS change
FROM mart_builds WHERE build IN ('last_week', 'this_week')
QUALIFY build = 'this_week'
