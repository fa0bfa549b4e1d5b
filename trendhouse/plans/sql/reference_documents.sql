-- Category documents classified, the newest loadable file per region, and its items (last of repeated ids).
docs AS (
  SELECT file_path,
    CASE WHEN COALESCE(json_valid(content), FALSE) AND content <> '' THEN content END AS content,
    COALESCE(json_valid(content), FALSE) AND content <> '' AS valid_json,
    COALESCE(lower(trim(CASE WHEN regexp_matches(file_path, '(^|/)region=')
                             THEN regexp_extract(file_path, '(^|/)region=([^/]*)', 2) END)), 'unknown') AS region,
    CASE WHEN regexp_full_match(regexp_extract(file_path, '(^|/)date=([^/]*)', 2), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(regexp_extract(file_path, '(^|/)date=([^/]*)', 2), '%Y-%m-%d') AS DATE) END AS file_date
  FROM category_files
),
classified AS (
  SELECT *,
    CASE WHEN NOT valid_json THEN NULL
         WHEN json_type(content, '$.items') IS NULL THEN 'missing'
         WHEN json_type(content, '$.items') <> 'ARRAY' THEN 'not_array'
         WHEN json_array_length(content, '$.items') = 0 THEN 'empty'
         ELSE 'ok' END AS items_state
  FROM docs
),
loadable AS (
  SELECT * FROM classified WHERE valid_json AND items_state IN ('ok', 'missing')
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY region
                                 ORDER BY file_date IS NOT NULL DESC, file_date DESC, file_path DESC) AS rn
    FROM loadable) WHERE rn = 1
),
winner_items AS (
  SELECT file_path, region, pos, json_extract(content, '$.items[' || pos || ']') AS item
  FROM (SELECT file_path, region, content, unnest(range(CAST(json_array_length(content, '$.items') AS BIGINT))) AS pos
        FROM winners WHERE items_state = 'ok')
),
item_rows AS (
  SELECT file_path, region, pos, json_extract_string(item, '$.id') AS id,
         json_extract_string(item, '$.snippet.title') AS title
  FROM winner_items
),
reference_items AS (
  SELECT * FROM item_rows WHERE id IS NULL
  UNION ALL
  SELECT file_path, region, pos, id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, id ORDER BY pos DESC) AS rn
    FROM item_rows WHERE id IS NOT NULL) WHERE rn = 1
),
lookup AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS category_id,
         min(title) AS category_name
  FROM reference_items
  GROUP BY 1
  HAVING category_id IS NOT NULL
),
