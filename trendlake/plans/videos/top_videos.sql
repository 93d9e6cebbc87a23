SELECT row_number() OVER (ORDER BY viewcount DESC, likecount DESC, video_id, title, channel, published_at) AS rank, *
FROM {{trending_leaderboard}}
QUALIFY rank <= 10
