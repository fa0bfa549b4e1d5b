SELECT raw, rows,
  CASE WHEN regexp_full_match(raw, '\d{2}\.\d{2}\.\d{2}')
       THEN CAST(try_strptime('20' || substr(raw, 1, 2) || '-' || substr(raw, 7, 2) || '-' || substr(raw, 4, 2), '%Y-%m-%d') AS DATE)
  END AS compact,
  CASE WHEN regexp_full_match(raw, '\d{2}\.\d{2}\.\d{2}')
       THEN CAST(try_strptime('20' || substr(raw, 1, 2) || '-' || substr(raw, 7, 2) || '-' || substr(raw, 4, 2), '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(raw, '%Y-%m-%d') AS DATE)
  END AS mixed
FROM (SELECT trending_date AS raw, count(*) AS rows FROM trending_csv GROUP BY trending_date)
