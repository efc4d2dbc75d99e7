-- Distinct pages with their records; null unless the payload is a JSON array.
SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\[')
               THEN json_extract(payload, '$[*]') END AS records
FROM (SELECT DISTINCT * FROM srm_pages)
