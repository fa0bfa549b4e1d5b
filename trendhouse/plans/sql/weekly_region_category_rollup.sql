-- uses: enriched_rows
SELECT CAST(CASE grouping(region, week_start, category_name) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  region, week_start, category_name, count(*) AS observations, count(DISTINCT video_id) AS videos,
  CAST(sum(views) AS BIGINT) AS total_views
FROM (SELECT *, CAST(date_trunc('week', trending_date) AS DATE) AS week_start FROM enriched)
GROUP BY ROLLUP (region, week_start, category_name)
