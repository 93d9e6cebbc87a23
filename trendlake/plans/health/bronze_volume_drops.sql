WITH RECURSIVE landed AS (
    SELECT date_trunc('hour', processing_time) AS hour, count(*) AS landed_rows FROM {{bronze_rows}} GROUP BY ALL
), judged AS (
    SELECT min(hour) - INTERVAL 1 HOUR AS landed_hour, 0::BIGINT AS row_count, NULL::DOUBLE AS usual_rows,
           []::DOUBLE[] AS healthy
    FROM landed
    UNION ALL
    SELECT next_hour, next_count, usual, if(next_count < usual / 4, healthy, list_prepend(next_count, healthy)[:24])
    FROM (
        SELECT landed_hour + INTERVAL 1 HOUR AS next_hour, coalesce(landed_rows, 0) AS next_count, healthy,
               if(len(healthy) >= 3, list_median(healthy), NULL) AS usual
        FROM judged LEFT JOIN landed ON hour = landed_hour + INTERVAL 1 HOUR)
    WHERE next_hour < TIMESTAMP '2024-03-15'
)
SELECT landed_hour, row_count, usual_rows FROM judged WHERE row_count < usual_rows / 4
