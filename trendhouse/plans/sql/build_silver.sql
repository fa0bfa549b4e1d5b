-- uses: silver_rows
SELECT * FROM silver
