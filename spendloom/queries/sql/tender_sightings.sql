-- The record of each tender in each run that saw it.
-- uses: portal_pages
SELECT portal, record ->> 'id' AS tender_id, run_id, record
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS place
      FROM portal_pages WHERE endpoint = 'tenders')
WHERE tender_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY portal, tender_id, run_id
                               ORDER BY fetched_at DESC, pass_no DESC, page_no DESC, place DESC)
