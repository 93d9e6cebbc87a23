-- The rows of `classify_video_category`, without the prediction.
WITH archived AS (
    SELECT video_id, min(category) AS known_category, min(fetched_at) AS first_listed FROM {{poll_items}} GROUP BY ALL
)
SELECT video_id, min(title) AS title, known_category
FROM bronze_observations LEFT JOIN archived USING (video_id)
WHERE video_id IS NOT NULL AND title IS NOT NULL AND (known_category IS NULL OR first_listed >= TIMESTAMP '2024-03-05')
GROUP BY ALL
