-- uses: enriched_rows
SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total_views DESC, channel_title ASC NULLS LAST) AS INTEGER)
            AS rank_in_region,
       TIMESTAMP '2024-04-01 00:00:00' AS _aggregated_at
FROM (
  SELECT region, channel_title,
    count(DISTINCT video_id) AS total_videos,
    CAST(sum(views) AS BIGINT) AS total_views,
    CAST(sum(likes) AS BIGINT) AS total_likes,
    CAST(sum(comment_count) AS BIGINT) AS total_comments,
    avg(views) AS avg_views_per_video,
    CAST(sum(CAST(round(engagement_rate * 10000) AS BIGINT)) AS DOUBLE) / CAST(count(engagement_rate) AS DOUBLE) / 10000
      AS avg_engagement_rate,
    max(views) AS peak_views,
    count(*) AS times_trending,
    min(trending_date) AS first_trending,
    max(trending_date) AS last_trending,
    list_sort(array_agg(DISTINCT category_name)) AS categories
  FROM enriched
  GROUP BY region, channel_title
)
