-- uses: tender_sightings
WITH contents AS (
    SELECT portal, tender_id, run_id, list((fullkey, atom::VARCHAR) ORDER BY fullkey) AS leaves
    FROM tender_sightings, json_tree(record)
    WHERE NOT regexp_matches(fullkey, '^\$\.relevance($|[.\[])')
    GROUP BY ALL
)
SELECT portal, tender_id, run_id, if(lag(run_id) OVER w IS NULL, 'new', 'changed') AS change,
       lag(run_id) OVER w AS previous_run
FROM contents
WINDOW w AS (PARTITION BY portal, tender_id ORDER BY run_id)
QUALIFY leaves IS DISTINCT FROM lag(leaves) OVER w
