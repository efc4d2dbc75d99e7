-- uses: line_version_history
SELECT * EXCLUDE (superseded_at, changed_fields) RENAME (version_no AS version_cnt)
FROM line_version_history WHERE superseded_at IS NULL
