-- uses: tender_sightings listing_completeness
SELECT portal, tender_id, last_seen_run, list(run_id ORDER BY run_id)[2] AS deleted_run,
       count(*) AS missed_complete_runs
FROM (SELECT portal, tender_id, max(run_id) AS last_seen_run FROM tender_sightings GROUP BY ALL)
JOIN listing_completeness USING (portal)
WHERE is_complete AND run_id > last_seen_run
GROUP BY ALL HAVING count(*) >= 2
