-- uses: silver_rows
SELECT video_id, region, first_trending, published, CAST(first_trending - published AS INTEGER) AS days FROM (
  SELECT video_id, region, min(trending_date) AS first_trending,
    CAST(TRY_CAST(arg_min(publish_time, trending_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS published
  FROM silver WHERE trending_date IS NOT NULL GROUP BY video_id, region)
