-- uses: enriched_rows
SELECT video_id, region, trending_date, channel_title, category_id, category_name, views FROM enriched
