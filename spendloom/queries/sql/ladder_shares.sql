-- The ladder of definitions without its labels.
-- uses: rated_deliveries
WITH trials AS (
    SELECT unnest([1, 3, 4, 5, 6, 7, 8, 9, 10]) AS ord, unnest([
        len(got) > 0,
        list_sum([r.qty FOR r IN got IF r.status = 'accepted']) >= qty,
        list_min([r.late FOR r IN got]) <= 0,
        list_max([r.late FOR r IN got]) <= 7,
        list_max([r.late FOR r IN got]) <= 3,
        list_max([r.late FOR r IN got]) <= 0,
        list_sum([r.qty FOR r IN got IF r.status != 'rejected' AND r.late <= 0]) >= qty,
        list_sum([r.qty FOR r IN got IF r.status = 'accepted' AND r.late_utc <= 0]) >= qty,
        list_sum([r.qty FOR r IN got IF r.status = 'accepted' AND r.late <= 0]) >= qty
    ]) AS passed
    FROM rated_deliveries
    UNION ALL
    SELECT 2, quality_status = 'accepted'
    FROM valid_receipts SEMI JOIN rated_deliveries USING (order_id, line_no)
)
SELECT rung::INT AS ord,
       ((2000 * count(*) FILTER (passed) + count(trials.ord)) // nullif(2 * count(trials.ord), 0)
        * 0.1)::DECIMAL(5, 1) AS pct
FROM range(1, 11) t(rung) LEFT JOIN trials ON trials.ord = rung
GROUP BY rung
