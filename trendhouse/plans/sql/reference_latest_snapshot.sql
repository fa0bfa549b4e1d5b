-- uses: reference_documents
SELECT w.region, w.file_path, w.file_date,
  CAST((SELECT count(*) FROM loadable l WHERE l.region = w.region) AS INTEGER) AS files_seen,
  CAST(CASE WHEN w.items_state = 'missing' THEN 1
            ELSE (SELECT count(*) FROM reference_items r WHERE r.file_path = w.file_path) END AS INTEGER) AS items
FROM winners w
