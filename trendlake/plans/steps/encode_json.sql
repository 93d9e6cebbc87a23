SELECT json_object('video_id', video_id, 'title', title, 'channel', channel, 'published_at', published_at,
                   'viewCount', viewcount, 'likeCount', likecount, 'ingested_at', ingested_at)::VARCHAR AS text
FROM {{item_messages}}
