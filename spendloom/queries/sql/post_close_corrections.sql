-- uses: mart_builds
SELECT order_id, line_no,
       CASE WHEN a.build IS NULL THEN 'added' WHEN b.build IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.planned_delivery_date AS closed_planned_delivery_date,
       b.planned_delivery_date AS current_planned_delivery_date,
       a.qty_ordered AS closed_qty_ordered, b.qty_ordered AS current_qty_ordered,
       a.qty_accepted_on_time AS closed_qty_accepted_on_time,
       b.qty_accepted_on_time AS current_qty_accepted_on_time,
       a.is_otif AS closed_is_otif, b.is_otif AS current_is_otif
FROM (FROM mart_builds WHERE build = 'closed') a
FULL JOIN (FROM mart_builds WHERE build = 'reopened') b USING (order_id, line_no)
WHERE (a.planned_delivery_date, a.qty_ordered, a.qty_accepted_on_time, a.is_otif) IS DISTINCT FROM
      (b.planned_delivery_date, b.qty_ordered, b.qty_accepted_on_time, b.is_otif)
