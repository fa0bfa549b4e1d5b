-- uses: observations
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY video_id, region, trending_date
    ORDER BY source_priority DESC, snapshot_at DESC NULLS LAST, views DESC NULLS LAST,
      title ASC NULLS FIRST, channel_title ASC NULLS FIRST, category_id ASC NULLS FIRST,
      publish_time ASC NULLS FIRST, tags ASC NULLS FIRST, likes ASC NULLS FIRST, dislikes ASC NULLS FIRST,
      comment_count ASC NULLS FIRST, thumbnail_link ASC NULLS FIRST, comments_disabled ASC NULLS FIRST,
      ratings_disabled ASC NULLS FIRST, video_error_or_removed ASC NULLS FIRST, description ASC NULLS FIRST) AS rn
  FROM prepared)
WHERE rn = 1
