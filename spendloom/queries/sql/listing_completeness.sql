-- uses: tender_sightings
WITH ids AS (SELECT portal, run_id, count(*) AS ids FROM tender_sightings GROUP BY ALL)
SELECT portal, run_id, count(DISTINCT pass_no) AS passes, count(*) AS page_rows,
       count(*) - count(records) AS bad_pages, ifnull(max(ids), 0) AS distinct_ids,
       min(total_count) AS min_total, max(total_count) AS max_total,
       CASE WHEN count(total_count) = 0 THEN 'no_total'
            WHEN count(DISTINCT total_count) > 1 THEN 'total_changed'
            WHEN distinct_ids = min_total THEN 'complete' ELSE 'count_mismatch' END AS verdict,
       verdict = 'complete' AS is_complete
FROM portal_pages LEFT JOIN ids USING (portal, run_id)
WHERE endpoint = 'tenders' GROUP BY 1, 2
