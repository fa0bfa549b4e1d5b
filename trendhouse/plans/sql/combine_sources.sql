-- uses: observations
SELECT * FROM combined
