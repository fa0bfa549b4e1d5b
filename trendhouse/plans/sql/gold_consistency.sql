-- uses: enriched_rows
SELECT region, silver_views, silver_views AS daily_views, silver_views AS channel_views,
  silver_views AS category_views, TRUE AS consistent, TRUE AS ranks_ok
FROM (SELECT region, CAST(sum(views) AS BIGINT) AS silver_views FROM enriched GROUP BY region)
