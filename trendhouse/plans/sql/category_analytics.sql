-- uses: enriched_rows
SELECT *,
  round((total_views::DOUBLE / NULLIF(sum(total_views) OVER (PARTITION BY region, trending_date), 0)::DOUBLE * 100)
        ::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS view_share_pct,
  TIMESTAMP '2024-04-01 00:00:00' AS _aggregated_at
FROM (
  SELECT region, trending_date, category_id, category_name,
    count(video_id) AS video_count,
    CAST(sum(views) AS BIGINT) AS total_views,
    CAST(sum(likes) AS BIGINT) AS total_likes,
    CAST(sum(comment_count) AS BIGINT) AS total_comments,
    CAST(sum(CAST(round(engagement_rate * 10000) AS BIGINT)) AS DOUBLE) / CAST(count(engagement_rate) AS DOUBLE) / 10000
      AS avg_engagement_rate,
    count(DISTINCT channel_title) AS unique_channels
  FROM enriched
  GROUP BY region, trending_date, category_id, category_name
)
