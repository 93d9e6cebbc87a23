SELECT 'channel_performance' AS gold_table, * FROM {{channel_performance}}
UNION ALL BY NAME
SELECT 'trending_leaderboard' AS gold_table, * FROM {{trending_leaderboard}}
UNION ALL BY NAME
SELECT 'hourly_growth' AS gold_table, * FROM {{hourly_growth}}
