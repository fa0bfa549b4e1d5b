-- uses: observations
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY video_id, region, trending_date
    ORDER BY source_priority DESC, snapshot_at DESC NULLS LAST, views DESC NULLS LAST,
      title ASC NULLS FIRST, channel_title ASC NULLS FIRST, category_id ASC NULLS FIRST,
      publish_time ASC NULLS FIRST, tags ASC NULLS FIRST, likes ASC NULLS FIRST, dislikes ASC NULLS FIRST,
      comment_count ASC NULLS FIRST, thumbnail_link ASC NULLS FIRST, comments_disabled ASC NULLS FIRST,
      ratings_disabled ASC NULLS FIRST, video_error_or_removed ASC NULLS FIRST, description ASC NULLS FIRST) AS rn
  FROM prepared
),
winners AS (SELECT * FROM ranked WHERE rn = 1)
SELECT 'null_video_id' AS invariant, count_if(video_id IS NULL) AS count, count_if(video_id IS NULL) > 0 AS fatal FROM winners
UNION ALL
SELECT 'null_trending_date', count_if(trending_date IS NULL), count_if(trending_date IS NULL) > 0 FROM winners
UNION ALL
SELECT 'negative_views', count_if(views < 0), count_if(views < 0) > 0 FROM winners
UNION ALL
SELECT 'duplicate_keys', count(*), count(*) > 0 FROM (
  SELECT video_id, region, trending_date FROM winners GROUP BY ALL HAVING count(*) > 1)
