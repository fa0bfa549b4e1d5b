-- uses: silver_rows
SELECT region, trending_date,
  count(video_id) AS total_videos,
  CAST(sum(views) AS BIGINT) AS total_views,
  CAST(sum(likes) AS BIGINT) AS total_likes,
  CAST(sum(dislikes) AS BIGINT) AS total_dislikes,
  CAST(sum(comment_count) AS BIGINT) AS total_comments,
  avg(views) AS avg_views_per_video,
  CAST(sum(CAST(round(like_ratio * 10000) AS BIGINT)) AS DOUBLE) / CAST(count(like_ratio) AS DOUBLE) / 10000 AS avg_like_ratio,
  CAST(sum(CAST(round(engagement_rate * 10000) AS BIGINT)) AS DOUBLE) / CAST(count(engagement_rate) AS DOUBLE) / 10000 AS avg_engagement_rate,
  max(views) AS max_views,
  count(DISTINCT channel_title) AS unique_channels,
  count(DISTINCT category_id) AS unique_categories,
  TIMESTAMP '2024-04-01 00:00:00' AS _aggregated_at
FROM silver
GROUP BY region, trending_date
