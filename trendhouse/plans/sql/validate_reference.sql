-- uses: reference_documents
SELECT file_path, valid_json, items_state,
  CAST(CASE WHEN items_state = 'ok' THEN json_array_length(content, '$.items') END AS INTEGER) AS item_count,
  CAST(CASE WHEN items_state = 'ok' THEN
    (SELECT count(*) FROM (SELECT unnest(range(CAST(json_array_length(content, '$.items') AS BIGINT))) AS p)
     WHERE json_extract_string(content, '$.items[' || p || '].id') IS NULL) END AS INTEGER) AS missing_id,
  CAST(CASE WHEN items_state = 'ok' THEN
    (SELECT count(*) FROM (SELECT unnest(range(CAST(json_array_length(content, '$.items') AS BIGINT))) AS p)
     WHERE json_extract_string(content, '$.items[' || p || '].snippet.title') IS NULL) END AS INTEGER) AS missing_title,
  (NOT valid_json) OR items_state IN ('empty', 'not_array') AS error
FROM classified
