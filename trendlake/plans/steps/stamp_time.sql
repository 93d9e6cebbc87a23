SELECT *, TIMESTAMP '2024-03-15' AS ingestion_time FROM {{bronze_rows}}
