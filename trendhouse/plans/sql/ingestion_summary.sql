SELECT ingestion_id,
  list_sort(COALESCE(array_agg(DISTINCT region) FILTER (WHERE ok), [])) AS succeeded,
  list_sort(COALESCE(array_agg(DISTINCT region) FILTER (WHERE NOT ok), [])) AS failed,
  CAST(sum(errors) AS BIGINT) AS failures
FROM (
  SELECT ingestion_id, region,
    count_if(type = 'trending') > 0 AND count_if(type = 'categories') > 0 AND count_if(error IS NOT NULL) = 0 AS ok,
    count_if(error IS NOT NULL) AS errors
  FROM fetch_attempts GROUP BY ingestion_id, region)
GROUP BY ingestion_id
