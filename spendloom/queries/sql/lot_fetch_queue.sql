-- uses: tender_versions lot_responses
WITH attempts AS (
    SELECT *, count(lots) OVER (
        PARTITION BY tender_id ORDER BY fetched_at DESC, run_id DESC, attempt_no DESC) = 0 AS pending
    FROM lot_responses
)
SELECT portal, tender_id, status, max(fetched_at) FILTER (lots IS NOT NULL) AS loaded_at,
       count(*) FILTER (pending) AS failed_attempts,
       last(http_status ORDER BY fetched_at, run_id, attempt_no) FILTER (pending)
           AS last_error_status,
       CASE WHEN loaded_at IS NULL THEN 'new'
            WHEN count(lots) FILTER (run_id >= valid_from_run) = 0 THEN 'changed'
            WHEN status IN ('collecting', 'evaluating') THEN 'active' ELSE 'recheck' END AS reason,
       greatest(DATE '2026-08-13',
                if(reason = 'recheck', (loaded_at + INTERVAL 3 HOUR)::DATE + 30, NULL)) AS due_on
FROM tender_versions LEFT JOIN attempts USING (tender_id)
WHERE is_current AND NOT is_deleted
GROUP BY portal, tender_id, status
