-- uses: line_version_history
SELECT * EXCLUDE (superseded_at, changed_fields) RENAME (version_no AS version_cnt),
       greatest(DATE '2026-08-05', (updated_at + INTERVAL '21:59:59')::DATE) AS loaded_on
FROM line_version_history
WHERE updated_at <= '2026-08-12 02:00' AND ifnull(superseded_at > '2026-08-12 02:00', true)
