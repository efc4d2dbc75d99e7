-- uses: typed_lines
SELECT *,
       row_number() OVER w::INT AS version_no,
       lead(updated_at) OVER w AS superseded_at,
       CASE WHEN row_number() OVER w > 1 THEN concat_ws(',',
           CASE WHEN item_id != lag(item_id) OVER w THEN 'item_id' END,
           CASE WHEN qty != lag(qty) OVER w THEN 'qty' END,
           CASE WHEN price != lag(price) OVER w THEN 'price' END,
           CASE WHEN plan_price IS DISTINCT FROM lag(plan_price) OVER w THEN 'plan_price' END,
           CASE WHEN uom_code != lag(uom_code) OVER w THEN 'uom_code' END,
           CASE WHEN planned_delivery_date != lag(planned_delivery_date) OVER w
                THEN 'planned_delivery_date' END,
           CASE WHEN status != lag(status) OVER w THEN 'status' END)
       END AS changed_fields
FROM (SELECT DISTINCT * EXCLUDE (original) FROM typed_lines)
WHERE COLUMNS(* EXCLUDE (plan_price)) IS NOT NULL AND qty > 0 AND status IN ('active', 'cancelled')
WINDOW w AS (
    PARTITION BY order_id, line_no
    ORDER BY updated_at, status, qty, price, plan_price NULLS FIRST, planned_delivery_date,
             item_id, uom_code
)
