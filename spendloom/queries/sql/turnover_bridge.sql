-- uses: typed_lines received_values
WITH raw_rows AS (
    SELECT row_number() OVER (PARTITION BY original) AS copy_no,
           qty::DECIMAL(38, 4) * price * rate_to_rub AS value
    FROM typed_lines JOIN typed_headers h USING (order_id)
    JOIN daily_rates r ON r.currency = h.currency AND rate_date = order_date
    WHERE year(order_date) = 2025
), ordered AS (
    FROM priced_lines WHERE year(order_date) = 2025 AND status = 'active'
), entries(step, value) AS (
    SELECT '1', value FROM raw_rows
    UNION ALL SELECT '2', value FROM raw_rows WHERE copy_no = 1
    UNION ALL SELECT '3', amount_rub FROM priced_lines WHERE year(order_date) = 2025
    UNION ALL SELECT '4', amount_rub FROM ordered
    UNION ALL SELECT '4a', amount_rub FROM ordered WHERE is_in_catalog
    UNION ALL SELECT '4b', amount_rub FROM ordered WHERE currency = 'RUB' OR isodow(order_date) < 6
    UNION ALL SELECT '4c', amount_rub FROM ordered WHERE currency != 'CNY'
    UNION ALL SELECT '4c', order_value * rate_to_rub
        FROM ordered o JOIN daily_rates r ON rate_date = order_date
        WHERE o.currency = 'CNY' AND r.currency = 'USD'
    UNION ALL SELECT unnest(['5', if(status = 'active', '5a', NULL),
                             if(quality_status = 'accepted', '5b', NULL)]), value
        FROM received_values WHERE year(received_date_msk) = 2025
), sums AS (
    SELECT step, sum(value) AS total
    FROM unnest(['1', '2', '3', '4', '4a', '4b', '4c', '5', '5a', '5b']) t(step)
    LEFT JOIN entries USING (step) GROUP BY step
)
SELECT step, (total / 1e6)::DECIMAL(20, 1) AS mln_rub,
       (100 * total / (SELECT nullif(total, 0) FROM sums WHERE step = '4') - 100)::DECIMAL(12, 1)
           AS pct_vs_clean_ordered
FROM sums
