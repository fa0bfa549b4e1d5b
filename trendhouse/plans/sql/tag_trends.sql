-- uses: observations
csv_tags AS (
  SELECT video_id, region,
    CASE WHEN regexp_full_match(trending_date, '\d{2}\.\d{2}\.\d{2}')
         THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-'
                                || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS trending_date,
    CASE WHEN tags IS NULL OR trim(tags) = '[none]' THEN []
         ELSE list_transform(string_split(tags, '|'), lambda p: regexp_replace(trim(p), '^"(.*)"$', '\1')) END AS tag_list
  FROM trending_csv
),
api_tags AS (
  SELECT item.id AS video_id, region,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS trending_date,
    item.snippet.tags AS tag_list
  FROM api_items
),
all_tags AS (
  SELECT video_id, lower(trim(region)) AS region, trending_date, lower(trim(unnest(tag_list))) AS tag
  FROM (SELECT * FROM csv_tags UNION ALL SELECT * FROM api_tags)
  WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
)
SELECT region, CAST(date_trunc('week', trending_date) AS DATE) AS week_start, tag, count(DISTINCT video_id) AS videos
FROM all_tags WHERE tag IS NOT NULL AND tag <> ''
GROUP BY ALL
