-- uses: peer_fractions
SELECT category, master_supplier_id, count(*) AS compared_prices,
       count(*) FILTER (n > 0 AND 100 * excess > 15 * n * q) AS dear_prices,
       sum(amount)::DECIMAL(30, 2) AS amount_rub, sum(n * q / d / 100) AS amount_at_median_rub,
       amount_rub / nullif(amount_at_median_rub, 0) AS price_index
FROM peer_fractions WHERE NOT across_packs GROUP BY 1, 2
