-- uses: tender_changes tender_deletions
SELECT portal, tender_id, row_number() OVER w::INT AS version_no, run_id AS valid_from_run,
       lead(run_id) OVER w AS valid_to_run, record ->> 'title' AS title,
       record ->> 'status' AS status,
       try_cast(record ->> '$.budget.amount' AS DECIMAL(20, 2)) AS budget_amount,
       valid_to_run IS NULL AS is_current, is_current AND deleted_run IS NOT NULL AS is_deleted
FROM tender_changes JOIN tender_sightings USING (portal, tender_id, run_id)
LEFT JOIN tender_deletions USING (portal, tender_id)
WINDOW w AS (PARTITION BY portal, tender_id ORDER BY run_id)
