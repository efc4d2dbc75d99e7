-- uses: typed_quotes
WITH days AS (
    SELECT day::DATE AS day FROM range(DATE '2024-01-01', DATE '2026-08-13', INTERVAL 1 DAY) t(day)
)
SELECT currency, day AS rate_date, arg_max(rate_to_rub, q.rate_date) AS rate_to_rub,
       max(q.rate_date) AS source_rate_date
FROM days JOIN typed_quotes q ON q.rate_date <= day
WHERE currency != 'RUB' AND q.rate_to_rub > 0
GROUP BY currency, day
UNION ALL
SELECT 'RUB', day, 1::DECIMAL(18, 6), day FROM days
