-- Every exchange quote typed.
SELECT try_cast(regexp_extract(rate_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS rate_date,
       nullif(currency, '') AS currency,
       try_cast(regexp_extract(rate_to_rub, '^-?\d+(\.\d{1,6}0*)?$') AS DECIMAL(18, 6))
           AS rate_to_rub
FROM fx_rates
