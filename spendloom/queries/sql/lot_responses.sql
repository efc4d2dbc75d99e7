-- Distinct responses with their lots; null unless the fetch succeeded.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
       CASE WHEN http_status = 200 AND json_valid(payload) AND regexp_matches(payload, '^\s*\[')
            THEN json_extract(payload, '$[*]') END AS lots
FROM (SELECT DISTINCT * FROM srm_lot_responses)
