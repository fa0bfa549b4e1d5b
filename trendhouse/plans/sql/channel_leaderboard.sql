-- uses: enriched_rows
SELECT region, rank_in_region, channel_title, total_views, total_videos, times_trending FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total_views DESC, channel_title ASC NULLS LAST) AS INTEGER)
              AS rank_in_region
  FROM (SELECT region, channel_title, CAST(sum(views) AS BIGINT) AS total_views,
               count(DISTINCT video_id) AS total_videos, count(*) AS times_trending
        FROM enriched GROUP BY region, channel_title))
WHERE rank_in_region <= 10
