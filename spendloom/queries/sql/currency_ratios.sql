-- uses: ordered_prices typed_quotes
WITH benchmarks AS (
    SELECT item_id, uom_code, median(price) AS benchmark FROM ordered_prices
    WHERE currency = 'RUB' GROUP BY ALL
)
SELECT p.currency, count(*) AS compared_rows,
       median(price * rate_to_rub / benchmark) AS median_ratio
FROM ordered_prices p JOIN benchmarks USING (item_id, uom_code)
ASOF JOIN (FROM typed_quotes WHERE rate_to_rub > 0) q
    ON q.currency = p.currency AND order_date >= rate_date
WHERE p.currency != 'RUB' AND benchmark > 0 AND order_date IS NOT NULL
GROUP BY 1
