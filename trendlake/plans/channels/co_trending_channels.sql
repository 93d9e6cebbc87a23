WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS polls
    FROM (SELECT DISTINCT poll_id, chart_id, channel_id FROM {{poll_items}} WHERE channel_id IS NOT NULL)
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_polls,
       count(DISTINCT a.chart_id) AS shared_charts, count(*) / (max(a.polls) + max(b.polls) - count(*)) AS jaccard
FROM listed a JOIN listed b ON a.poll_id = b.poll_id AND a.channel_id < b.channel_id
GROUP BY ALL
