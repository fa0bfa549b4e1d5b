-- uses: reference_documents
snapshot_days AS (
  SELECT region, file_date AS day, max(file_path) AS file_path,
    row_number() OVER (PARTITION BY region ORDER BY file_date NULLS FIRST) AS number
  FROM loadable WHERE items_state = 'ok' GROUP BY region, file_date
),
listed AS (
  SELECT region, number, pos, json_extract_string(item, '$.id') AS id, json_extract_string(item, '$.snippet.title') AS title
  FROM (SELECT region, number, pos, json_extract(content, '$.items[' || pos || ']') AS item
        FROM (SELECT s.region, s.number, l.content, unnest(range(CAST(json_array_length(l.content, '$.items') AS BIGINT))) AS pos
              FROM snapshot_days s JOIN loadable l USING (file_path)))
),
named AS (
  SELECT region, id, number, arg_max(struct_pack(title := title), pos).title AS title
  FROM listed WHERE id IS NOT NULL GROUP BY region, id, number
),
runs AS (
  SELECT *, number - row_number() OVER (PARTITION BY region, id, title ORDER BY number) AS run FROM named
),
intervals AS (
  SELECT region, id, title, min(number) AS first_number, max(number) AS last_number FROM runs GROUP BY region, id, title, run
)
SELECT i.region, i.id, i.title, f.day AS valid_from, n.day AS valid_to, n.number IS NULL AS is_current
FROM intervals i
JOIN snapshot_days f ON f.region = i.region AND f.number = i.first_number
LEFT JOIN snapshot_days n ON n.region = i.region AND n.number = i.last_number + 1
