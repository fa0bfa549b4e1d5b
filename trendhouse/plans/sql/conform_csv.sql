-- uses: observations
SELECT * EXCLUDE (snapshot_at, source_priority) FROM conformed_csv
