-- uses: line_version_history
SELECT * EXCLUDE (superseded_at, changed_fields) RENAME (version_no AS version_cnt),
       superseded_at IS NOT NULL AS edited_later
FROM line_version_history
WHERE updated_at < '2026-08-13' AND coalesce(superseded_at >= '2026-08-13', true)
