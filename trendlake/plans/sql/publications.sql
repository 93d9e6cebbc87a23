SELECT video_id, min(published) AS published
FROM {{observations}}
WHERE published IS NOT NULL
GROUP BY ALL
