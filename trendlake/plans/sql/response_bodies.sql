-- Every response with its JSON `body`, which is null unless it is a complete object.
SELECT response_id, chart_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, http_status,
       CASE WHEN json_valid(response_body)
            THEN CASE WHEN json_type(response_body) = 'OBJECT' THEN response_body END END AS body
FROM api_responses
