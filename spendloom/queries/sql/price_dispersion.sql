-- uses: ordered_prices
WITH roubles AS (FROM ordered_prices WHERE currency = 'RUB')
SELECT count(cv) AS item_count, avg(cv) AS cv_within_item,
       (SELECT stddev_samp(price) / nullif(avg(price), 0) FROM roubles) AS cv_overall
FROM (SELECT stddev_samp(price) / nullif(avg(price), 0) AS cv FROM roubles
      GROUP BY item_id HAVING count(item_id) >= 10)
