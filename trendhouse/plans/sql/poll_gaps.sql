SELECT t.ingestion_id, t.region, t.fetched,
  COALESCE(l.files, 0) AS files, COALESCE(l.items, 0) AS items,
  CASE WHEN NOT t.fetched THEN 'failed' WHEN COALESCE(l.files, 0) = 0 THEN 'missing'
       WHEN COALESCE(l.items, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM (SELECT ingestion_id, region, bool_and(error IS NULL) AS fetched
      FROM fetch_attempts WHERE type = 'trending' GROUP BY ingestion_id, region) t
LEFT JOIN (SELECT _pipeline_metadata.ingestion_id AS ingestion_id, _pipeline_metadata.region AS region,
                  count(*) AS files, CAST(sum(COALESCE(len(items), 0)) AS BIGINT) AS items
           FROM api_responses GROUP BY 1, 2) l
  ON t.ingestion_id = l.ingestion_id AND t.region = l.region
