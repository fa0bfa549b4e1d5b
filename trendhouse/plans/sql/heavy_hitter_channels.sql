-- uses: silver_rows
SELECT region, channel_title, n::DOUBLE / total::DOUBLE * 100 AS est_share FROM (
  SELECT region, channel_title, count(*) AS n, sum(count(*)) OVER (PARTITION BY region) AS total
  FROM silver WHERE channel_title IS NOT NULL GROUP BY region, channel_title)
WHERE n::DOUBLE / total::DOUBLE * 100 >= 5.0
