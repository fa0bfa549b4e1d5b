-- uses: observations
SELECT * EXCLUDE (source_priority) FROM conformed_api
