-- uses: otif_mart priced_lines
WITH failures AS (
    FROM priced_lines SEMI JOIN (FROM otif_mart WHERE NOT is_otif) USING (order_id, line_no)
), marked AS (
    SELECT category, order_type, EXISTS (
        FROM failures f
        WHERE f.item_id = l.item_id AND f.delivery_city = l.delivery_city
          AND f.order_id != l.order_id AND l.order_date - f.planned_delivery_date BETWEEN 1 AND 14
    ) AS after_failure
    FROM priced_lines l WHERE status = 'active'
)
SELECT category, after_failure, count(*) AS line_count,
       count(*) FILTER (order_type IN ('Срочная', 'Аварийная')) AS urgent_lines,
       urgent_lines / line_count AS urgent_share
FROM marked GROUP BY 1, 2
