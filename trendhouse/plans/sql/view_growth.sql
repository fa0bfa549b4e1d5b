-- uses: silver_rows
SELECT video_id, region, trending_date, views, prev_views, views - prev_views AS growth,
  CASE WHEN prev_views > 0 THEN round((((views - prev_views)::DOUBLE / prev_views::DOUBLE) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS growth_pct
FROM (SELECT *, CASE WHEN lag(trending_date) OVER w = trending_date - 1 THEN lag(views) OVER w END AS prev_views
      FROM silver WINDOW w AS (PARTITION BY video_id, region ORDER BY trending_date))
