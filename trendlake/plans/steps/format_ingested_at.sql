SELECT response_id, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS ingested_at FROM {{response_bodies}}
