-- Both raw shapes conformed to the observation columns, tagged with their source priority.
conformed_csv AS (
  SELECT
    video_id, title, channel_title,
    TRY_CAST(NULLIF(regexp_extract(category_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS category_id,
    publish_time, tags,
    TRY_CAST(NULLIF(regexp_extract(views, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS views,
    TRY_CAST(NULLIF(regexp_extract(likes, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS likes,
    TRY_CAST(NULLIF(regexp_extract(dislikes, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS dislikes,
    TRY_CAST(NULLIF(regexp_extract(comment_count, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS comment_count,
    thumbnail_link,
    CASE WHEN lower(trim(comments_disabled)) IN ('true','t','yes','y','1') THEN TRUE
         WHEN lower(trim(comments_disabled)) IN ('false','f','no','n','0') THEN FALSE END AS comments_disabled,
    CASE WHEN lower(trim(ratings_disabled)) IN ('true','t','yes','y','1') THEN TRUE
         WHEN lower(trim(ratings_disabled)) IN ('false','f','no','n','0') THEN FALSE END AS ratings_disabled,
    CASE WHEN lower(trim(video_error_or_removed)) IN ('true','t','yes','y','1') THEN TRUE
         WHEN lower(trim(video_error_or_removed)) IN ('false','f','no','n','0') THEN FALSE END AS video_error_or_removed,
    description, region,
    CASE WHEN regexp_full_match(trending_date, '\d{2}\.\d{2}\.\d{2}')
         THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-'
                                || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS trending_date,
    CAST(NULL AS TIMESTAMP) AS snapshot_at,
    1 AS source_priority
  FROM trending_csv
),
api_items AS (
  SELECT region, date, _pipeline_metadata.ingestion_timestamp AS ingestion_timestamp, unnest(items) AS item
  FROM api_responses
),
conformed_api AS (
  SELECT
    item.id AS video_id, item.snippet.title AS title, item.snippet.channelTitle AS channel_title,
    TRY_CAST(NULLIF(regexp_extract(item.snippet.categoryId, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS category_id,
    item.snippet.publishedAt AS publish_time,
    CAST(NULL AS VARCHAR) AS tags,
    TRY_CAST(NULLIF(regexp_extract(item.statistics.viewCount, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS views,
    TRY_CAST(NULLIF(regexp_extract(item.statistics.likeCount, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS likes,
    CAST(0 AS BIGINT) AS dislikes,
    TRY_CAST(NULLIF(regexp_extract(item.statistics.commentCount, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS comment_count,
    CAST(NULL AS VARCHAR) AS thumbnail_link,
    FALSE AS comments_disabled, FALSE AS ratings_disabled, FALSE AS video_error_or_removed,
    item.snippet.description AS description,
    region,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS trending_date,
    TRY_CAST(ingestion_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS snapshot_at,
    2 AS source_priority
  FROM api_items
),
combined AS (
  SELECT * FROM conformed_csv
  UNION ALL BY NAME
  SELECT * FROM conformed_api
),
prepared AS (
  SELECT * REPLACE (lower(trim(region)) AS region) FROM combined WHERE video_id IS NOT NULL
),
