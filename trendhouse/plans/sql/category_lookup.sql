-- uses: reference_documents
SELECT category_id, category_name FROM lookup
