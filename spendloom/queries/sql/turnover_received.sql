-- uses: received_values
SELECT date_trunc('month', received_date_msk)::DATE AS month, v.currency, count(*) AS receipts,
       sum(value)::DECIMAL(30, 2) AS received_rub,
       sum(if(status = 'active', value, 0))::DECIMAL(30, 2) AS active_only_rub,
       sum(if(quality_status = 'accepted', value, 0))::DECIMAL(30, 2) AS accepted_only_rub,
       sum(qty_received::DECIMAL(38, 4) * price * ifnull(rate_to_rub, fx_rate_to_rub))
           ::DECIMAL(30, 2) AS at_receipt_rate_rub
FROM received_values v
LEFT JOIN daily_rates r ON r.currency = v.currency AND rate_date = received_date_msk
WHERE received_date_msk BETWEEN '2024-01-01' AND '2026-08-12'
GROUP BY ALL
