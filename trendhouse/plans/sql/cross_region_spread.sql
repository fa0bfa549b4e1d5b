-- uses: silver_rows
SELECT video_id, list_sort(array_agg(region)) AS regions, CAST(count(*) AS INTEGER) AS n_regions,
  min(first_date) AS first_date, arg_min(region, (first_date, region)) AS first_region,
  CAST(max(first_date) - min(first_date) AS INTEGER) AS max_lag_days
FROM (SELECT video_id, region, min(trending_date) AS first_date FROM silver
      WHERE trending_date IS NOT NULL GROUP BY video_id, region)
GROUP BY video_id
