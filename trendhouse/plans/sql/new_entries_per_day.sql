-- uses: silver_rows
SELECT region, trending_date, count(DISTINCT video_id) AS total,
  count(DISTINCT video_id) FILTER (WHERE prev_date IS NULL) AS new,
  count(DISTINCT video_id) FILTER (WHERE prev_date = trending_date - 1) AS continuing,
  count(DISTINCT video_id) - count(DISTINCT video_id) FILTER (WHERE prev_date IS NULL)
    - count(DISTINCT video_id) FILTER (WHERE prev_date = trending_date - 1) AS returning
FROM (SELECT *, lag(trending_date) OVER (PARTITION BY video_id, region ORDER BY trending_date) AS prev_date
      FROM silver WHERE trending_date IS NOT NULL)
GROUP BY region, trending_date
