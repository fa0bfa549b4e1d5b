-- uses: observations
SELECT video_id, region, trending_date, csv_views, api_views, api_views - csv_views AS diff FROM (
  SELECT video_id, region, trending_date,
    max(views) FILTER (WHERE source_priority = 1) AS csv_views,
    arg_max(views, (snapshot_at IS NOT NULL, snapshot_at, views)) FILTER (WHERE source_priority = 2 AND views IS NOT NULL)
      AS api_views,
    count_if(source_priority = 1) AS n_csv, count_if(source_priority = 2) AS n_api
  FROM prepared
  GROUP BY video_id, region, trending_date)
WHERE n_csv > 0 AND n_api > 0
