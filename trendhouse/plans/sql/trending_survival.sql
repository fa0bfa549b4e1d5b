-- uses: silver_rows
dated AS (SELECT video_id, region, trending_date FROM silver WHERE trending_date IS NOT NULL),
entries AS (
  SELECT video_id, region, min(trending_date) AS entry, CAST(date_trunc('week', min(trending_date)) AS DATE) AS cohort_week
  FROM dated GROUP BY video_id, region
),
ends AS (SELECT region, max(trending_date) AS last_date FROM dated GROUP BY region),
seen AS (
  SELECT e.region, e.cohort_week, d.trending_date - e.entry AS day_n, count(*) AS trending
  FROM dated d JOIN entries e USING (video_id, region) GROUP BY ALL
),
days AS (
  SELECT region, cohort_week, unnest(range(CAST(max(day_n) + 1 AS BIGINT))) AS day_n FROM seen GROUP BY region, cohort_week
),
followed AS (
  SELECT d.region, d.cohort_week, d.day_n, count(*) AS followed
  FROM days d JOIN entries e USING (region, cohort_week) JOIN ends USING (region)
  WHERE e.entry + CAST(d.day_n AS INTEGER) <= last_date GROUP BY ALL
)
SELECT region, cohort_week, CAST(day_n AS INTEGER) AS day_n, COALESCE(trending, 0) AS trending, followed,
  COALESCE(trending, 0) / followed AS share
FROM followed LEFT JOIN seen USING (region, cohort_week, day_n)
