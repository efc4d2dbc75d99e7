-- uses: price_mart priced_versions
WITH earlier AS (
    SELECT item_id, uom_code, master_supplier_id, date_trunc('month', order_date)::DATE AS month,
           count(*) AS old_lines, sum(amount_rub)::DECIMAL(30, 2) AS old_amount_rub
    FROM priced_versions
    WHERE status = 'active' AND currency != 'CNY'
      AND updated_at < '2026-08-01' AND ifnull(superseded_at >= '2026-08-01', true)
    GROUP BY ALL
)
SELECT item_id, uom_code, master_supplier_id, month,
       CASE WHEN line_count IS NULL THEN 'only_old' WHEN old_lines IS NULL THEN 'only_new'
            WHEN line_count != old_lines
              OR 200 * abs(amount_rub - old_amount_rub) > abs(old_amount_rub) THEN 'changed'
       END AS difference,
       old_lines, line_count AS new_lines, old_amount_rub, amount_rub AS new_amount_rub
FROM earlier FULL JOIN price_mart USING (item_id, uom_code, master_supplier_id, month)
WHERE difference IS NOT NULL
