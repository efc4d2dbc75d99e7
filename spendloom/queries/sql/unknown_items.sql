-- uses: typed_lines typed_items priced_lines
WITH active AS (FROM priced_lines WHERE status = 'active')
SELECT item_id, raw_rows, count(order_id) AS active_lines,
       ifnull(sum(a.amount_rub), 0)::DECIMAL(30, 2) AS amount_rub,
       ifnull(sum(a.amount_rub), 0) / (SELECT nullif(sum(amount_rub), 0) FROM active)
           AS turnover_share
FROM (SELECT item_id, count(*) AS raw_rows FROM typed_lines ANTI JOIN typed_items USING (item_id)
      WHERE item_id IS NOT NULL GROUP BY 1)
LEFT JOIN active a USING (item_id)
GROUP BY 1, 2
