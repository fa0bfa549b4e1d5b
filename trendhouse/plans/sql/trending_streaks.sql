-- uses: silver_rows
SELECT video_id, region, min(trending_date) AS start_date, max(trending_date) AS end_date,
  CAST(max(trending_date) - min(trending_date) + 1 AS INTEGER) AS days,
  arg_min(views, trending_date) AS views_start, arg_max(views, trending_date) AS views_end
FROM (SELECT *, trending_date - CAST(row_number() OVER (PARTITION BY video_id, region ORDER BY trending_date) AS INTEGER) AS island
      FROM silver WHERE trending_date IS NOT NULL)
GROUP BY video_id, region, island
