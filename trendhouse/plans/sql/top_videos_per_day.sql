-- uses: silver_rows
SELECT region, trending_date, rank, video_id, title, channel_title, views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, trending_date ORDER BY views DESC, video_id ASC) AS INTEGER) AS rank
  FROM silver)
WHERE rank <= 10
