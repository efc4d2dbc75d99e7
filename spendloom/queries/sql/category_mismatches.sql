-- uses: typed_items priced_lines
WITH active AS (SELECT item_id, amount_rub AS amount FROM priced_lines WHERE status = 'active')
SELECT item_id, category, category_reported, count(amount) AS active_lines,
       ifnull(sum(amount), 0)::DECIMAL(30, 2) AS amount_rub,
       ifnull(sum(amount), 0) / (SELECT nullif(sum(amount), 0) FROM active) AS turnover_share
FROM typed_items LEFT JOIN active USING (item_id)
WHERE category != category_reported GROUP BY 1, 2, 3
