-- uses: observations
filled AS (
  SELECT * REPLACE (COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
                    COALESCE(dislikes, 0) AS dislikes, COALESCE(comment_count, 0) AS comment_count)
  FROM prepared
),
rated AS (
  SELECT *,
    CASE WHEN views > 0 THEN round((likes::DOUBLE / views::DOUBLE * 100)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
         ELSE 0.0 END AS like_ratio,
    CASE WHEN views > 0 THEN round(((likes::DOUBLE + dislikes::DOUBLE + comment_count::DOUBLE) / views::DOUBLE * 100)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
         ELSE 0.0 END AS engagement_rate,
    TIMESTAMP '2024-04-01 00:00:00' AS _processed_at,
    'daily_statistics' AS _job_name
  FROM filled
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY video_id, region, trending_date
    ORDER BY source_priority DESC, snapshot_at DESC NULLS LAST, views DESC NULLS LAST,
      title ASC NULLS FIRST, channel_title ASC NULLS FIRST, category_id ASC NULLS FIRST,
      publish_time ASC NULLS FIRST, tags ASC NULLS FIRST, likes ASC NULLS FIRST, dislikes ASC NULLS FIRST,
      comment_count ASC NULLS FIRST, thumbnail_link ASC NULLS FIRST, comments_disabled ASC NULLS FIRST,
      ratings_disabled ASC NULLS FIRST, video_error_or_removed ASC NULLS FIRST, description ASC NULLS FIRST) AS rn
  FROM rated
),
silver AS (
  SELECT video_id, title, channel_title, category_id, publish_time, tags, views, likes, dislikes, comment_count,
         thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed, description, region,
         trending_date, like_ratio, engagement_rate, _processed_at, _job_name
  FROM ranked WHERE rn = 1
),
