SELECT poll_id, chart_position, viewcount, likecount FROM {{poll_items}}
