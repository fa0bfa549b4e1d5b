-- uses: enriched_rows
SELECT region, category_id, count(*) AS observations, count(DISTINCT video_id) AS videos,
  CAST(sum(views) AS BIGINT) AS total_views, min(trending_date) AS first_date, max(trending_date) AS last_date
FROM enriched WHERE category_name = 'Unknown'
GROUP BY region, category_id
