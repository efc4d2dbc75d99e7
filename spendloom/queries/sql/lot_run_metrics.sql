-- uses: lot_responses
SELECT run_id, count(*) AS requests, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status = 401) AS unauthorized, count(DISTINCT tender_id) AS tenders,
       tenders - count(DISTINCT tender_id) FILTER (lots IS NOT NULL) AS failed_tenders,
       100 * failed_tenders > tenders AS is_partial,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       max(in_next_minute) AS peak_per_minute, peak_per_minute > 100 AS over_limit
FROM (
    SELECT *, count(*) OVER (PARTITION BY run_id ORDER BY epoch_us(fetched_at)
                             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_next_minute
    FROM lot_responses
)
GROUP BY run_id
