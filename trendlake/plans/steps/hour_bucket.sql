SELECT video_id, published_at, date_trunc('hour', published_at) AS hour FROM {{silver_rows}}
