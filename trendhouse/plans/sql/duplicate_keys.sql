-- uses: observations
SELECT video_id, region, trending_date, count(*) AS occurrences,
  count_if(source_priority = 1) AS csv_rows, count_if(source_priority = 2) AS api_rows,
  count(DISTINCT views) AS distinct_views
FROM prepared
GROUP BY video_id, region, trending_date
HAVING count(*) > 1
