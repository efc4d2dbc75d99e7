-- uses: typed_receipts typed_lines
WITH plans AS (
    SELECT order_id, line_no, planned_delivery_date AS due FROM typed_lines GROUP BY ALL
)
SELECT date_trunc('month', received_date_msk)::DATE AS month, count(*) AS pairs,
       count(*) FILTER (received_at_utc::DATE != received_date_msk) AS shifted,
       count(*) FILTER (received_at_utc::DATE <= due AND due < received_date_msk) AS flipped
FROM typed_receipts JOIN plans USING (order_id, line_no)
WHERE received_at_utc IS NOT NULL GROUP BY 1
