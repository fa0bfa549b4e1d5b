-- uses: observations
SELECT count(*) AS rows, count_if(video_id IS NULL) AS null_video_id, count_if(title IS NULL) AS null_title,
  count_if(channel_title IS NULL) AS null_channel_title, count_if(views IS NULL) AS null_views,
  count_if(views < 0) AS negative_views
FROM combined
