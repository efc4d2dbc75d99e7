-- uses: typed_headers
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS order_count,
       count(*) FILTER (order_type = 'Срочная') AS urgent_orders,
       count(*) FILTER (order_type = 'Аварийная') AS emergency_orders,
       (urgent_orders + emergency_orders) / order_count AS unplanned_share
FROM typed_headers SEMI JOIN po_lines USING (order_id)
WHERE order_date IS NOT NULL GROUP BY 1
