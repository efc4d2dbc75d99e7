-- uses: latest_lines priced_lines
SELECT date_trunc('month', h.order_date)::DATE AS month, h.currency,
       count(*) AS source_lines, count(p.qty) AS model_lines,
       sum(l.qty::DECIMAL(38, 4) * l.price)::DECIMAL(30, 2) AS source_amount,
       ifnull(sum(order_value), 0)::DECIMAL(30, 2) AS model_amount,
       200 * abs(source_amount - model_amount) <= abs(source_amount) AS within_tolerance
FROM latest_lines l JOIN typed_headers h USING (order_id)
LEFT JOIN priced_lines p USING (order_id, line_no)
WHERE l.status = 'active' AND h.order_date IS NOT NULL AND h.currency IS NOT NULL
GROUP BY 1, 2
