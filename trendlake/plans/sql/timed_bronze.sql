-- Bronze with both time texts parsed. A text is valid if formatting its time gives it back.
SELECT * EXCLUDE (seen, born),
       CASE WHEN strftime(seen, '%Y-%m-%d %H:%M:%S') = ingested_at THEN seen END AS observed_at,
       CASE WHEN strftime(born, '%Y-%m-%dT%H:%M:%SZ') = published_at THEN born END AS published
FROM (
    SELECT *,
           try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') AS seen,
           try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') AS born
    FROM {{bronze_rows}})
