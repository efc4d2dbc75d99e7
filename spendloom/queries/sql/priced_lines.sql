-- uses: priced_versions
SELECT * FROM priced_versions WHERE superseded_at IS NULL
