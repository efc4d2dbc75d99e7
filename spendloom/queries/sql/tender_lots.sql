-- uses: lot_responses
SELECT tender_id, lot ->> 'lotId' AS lot_id, lot ->> 'itemId' AS item_id,
       try_cast(lot ->> 'qty' AS DECIMAL(18, 4)) AS qty, lot ->> 'winnerInn' AS winner_inn,
       lot ->> 'orderId' AS order_id, run_id
FROM (SELECT *, unnest(lots) AS lot, generate_subscripts(lots, 1) AS place FROM lot_responses)
WHERE lot_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY tender_id, lot_id
                               ORDER BY fetched_at DESC, run_id DESC, attempt_no DESC, place DESC)
