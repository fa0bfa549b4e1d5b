-- uses: silver_rows, reference_documents
enriched AS (
  SELECT s.*, COALESCE(l.category_name, 'Unknown') AS category_name
  FROM silver s LEFT JOIN lookup l ON s.category_id = l.category_id
),
