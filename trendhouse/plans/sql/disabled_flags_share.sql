-- uses: enriched_rows
SELECT region, category_name, count(*) AS observations,
  round((count_if(comments_disabled)::DOUBLE / count(*)::DOUBLE * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS comments_disabled_pct,
  round((count_if(ratings_disabled)::DOUBLE / count(*)::DOUBLE * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS ratings_disabled_pct,
  round((count_if(video_error_or_removed)::DOUBLE / count(*)::DOUBLE * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS removed_pct
FROM enriched GROUP BY region, category_name
