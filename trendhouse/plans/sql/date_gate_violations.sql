-- uses: observations
SELECT 'csv' AS source, video_id, region, raw_date FROM (
  SELECT c.video_id, t.region, t.trending_date AS raw_date, c.trending_date
  FROM trending_csv t, LATERAL (SELECT t.video_id,
    CASE WHEN regexp_full_match(t.trending_date, '\d{2}\.\d{2}\.\d{2}')
         THEN CAST(try_strptime('20' || substr(t.trending_date, 1, 2) || '-' || substr(t.trending_date, 7, 2) || '-'
                                || substr(t.trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS trending_date) c)
WHERE video_id IS NOT NULL AND trending_date IS NULL
UNION ALL
SELECT 'api', item.id, region, date FROM api_items
WHERE item.id IS NOT NULL
  AND NOT COALESCE(regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, FALSE)
