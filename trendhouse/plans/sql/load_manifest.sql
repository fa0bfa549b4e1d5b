-- uses: reference_documents
all_items AS (
  SELECT file_path, json_extract_string(content, '$.items[' || pos || '].id') AS id
  FROM (SELECT file_path, content, unnest(range(CAST(json_array_length(content, '$.items') AS BIGINT))) AS pos
        FROM classified WHERE items_state = 'ok')
),
file_rows AS (
  SELECT file_path, count(DISTINCT id) + count_if(id IS NULL) AS n FROM all_items GROUP BY file_path
)
SELECT c.file_path, c.region,
  CAST(CASE WHEN c.items_state = 'ok' THEN f.n WHEN c.items_state = 'missing' THEN 1 END AS INTEGER) AS rows,
  CASE WHEN (NOT c.valid_json) OR c.items_state IN ('empty', 'not_array') THEN 'error' ELSE 'ok' END AS status,
  CASE WHEN NOT c.valid_json THEN 'invalid_json' WHEN c.items_state = 'empty' THEN 'empty_items'
       WHEN c.items_state = 'not_array' THEN 'items_not_array' END AS error_kind,
  (SELECT bool_or((NOT valid_json) OR items_state IN ('empty', 'not_array')) FROM classified) AS run_failed
FROM classified c LEFT JOIN file_rows f USING (file_path)
