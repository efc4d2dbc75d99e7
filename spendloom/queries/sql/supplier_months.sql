-- Sums of each master's due lines in every closed month, empty ones included.
-- uses: otif_mart priced_lines closed_months
WITH due AS (
    SELECT m.*, amount_rub, date_trunc('month', m.planned_delivery_date)::DATE AS month
    FROM otif_mart m JOIN priced_lines USING (order_id, line_no)
)
SELECT master_supplier_id, month, count(is_otif) AS n, count(*) FILTER (is_otif) AS k,
       avg(is_on_time::INT) AS on_time_rate, avg(is_in_full::INT) AS in_full_rate,
       sum(ifnull(amount_rub, 0)) AS amount, sum(if(is_otif, amount_rub, 0)) AS otif_amount
FROM (SELECT DISTINCT master_supplier_id, c.month
      FROM due SEMI JOIN closed_months USING (month), closed_months c)
LEFT JOIN due USING (master_supplier_id, month)
GROUP BY ALL
