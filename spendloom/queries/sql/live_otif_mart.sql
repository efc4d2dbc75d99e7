-- uses: mart_builds
SELECT * EXCLUDE (build) FROM mart_builds WHERE build = 'live'
