SELECT file_path,
  COALESCE(lower(trim(CASE WHEN regexp_matches(file_path, '(^|/)region=')
                           THEN regexp_extract(file_path, '(^|/)region=([^/]*)', 2) END)), 'unknown') AS region,
  CASE WHEN regexp_full_match(regexp_extract(file_path, '(^|/)date=([^/]*)', 2), '\d{4}-\d{2}-\d{2}')
       THEN CAST(try_strptime(regexp_extract(file_path, '(^|/)date=([^/]*)', 2), '%Y-%m-%d') AS DATE) END AS date,
  CASE WHEN regexp_full_match(regexp_extract(file_path, '(^|/)hour=([^/]*)', 2), '\d{2}')
       THEN regexp_extract(file_path, '(^|/)hour=([^/]*)', 2) END AS hour
FROM (SELECT file_path FROM api_responses UNION ALL SELECT file_path FROM category_files)
