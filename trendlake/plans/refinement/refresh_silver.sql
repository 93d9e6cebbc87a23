SELECT * FROM {{silver_rows}}
UNION ALL
SELECT * FROM {{create_silver}} ANTI JOIN silver_videos USING (video_id)
