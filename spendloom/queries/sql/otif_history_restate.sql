-- uses: closed_months priced_versions valid_receipts supplier_months
WITH back_then AS (
    SELECT month, qty <= (
        SELECT ifnull(sum(qty_received), 0) FROM valid_receipts r
        WHERE r.order_id = v.order_id AND r.line_no = v.line_no AND quality_status = 'accepted'
          AND received_date_msk <= planned_delivery_date) AS is_otif
    FROM closed_months JOIN priced_versions v ON date_trunc('month', planned_delivery_date) = month
    WHERE status = 'active' AND updated_at::DATE <= last_day(month)
      AND ifnull(superseded_at::DATE > last_day(month), true)
), today AS (
    SELECT month, sum(n) AS n, sum(k) AS k FROM supplier_months GROUP BY month
)
SELECT month, count(is_otif) AS lines_then, count(*) FILTER (is_otif) AS otif_then,
       avg(is_otif::INT) AS rate_then, ifnull(n, 0)::BIGINT AS lines_now,
       ifnull(k, 0)::BIGINT AS otif_now, k / nullif(n, 0) AS rate_now
FROM closed_months LEFT JOIN back_then USING (month) LEFT JOIN today USING (month)
GROUP BY month, n, k
