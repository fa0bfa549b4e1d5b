-- uses: observations
SELECT video_id, region, trending_date, snapshots, first_views, last_views, last_views - first_views AS gain FROM (
  SELECT video_id, lower(trim(region)) AS region, trending_date,
    count(DISTINCT snapshot_at) AS snapshots,
    COALESCE(arg_min(views, (snapshot_at, -views)) FILTER (WHERE snapshot_at IS NOT NULL), max(views)) AS first_views,
    COALESCE(arg_max(views, (snapshot_at, views)) FILTER (WHERE snapshot_at IS NOT NULL), max(views)) AS last_views
  FROM conformed_api WHERE video_id IS NOT NULL AND views IS NOT NULL
  GROUP BY video_id, lower(trim(region)), trending_date)
