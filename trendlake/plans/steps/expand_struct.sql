SELECT poll_id, chart_position, title, channel AS channeltitle, published_at AS publishedat, channel_id AS channelid,
       category AS categoryid, to_json(tags)::VARCHAR AS tags
FROM {{poll_items}}
