SELECT video_id, min(spell_start) AS first_seen, max(spell_end) AS last_seen, count(*) AS spells,
       sum(date_diff('second', spell_start, spell_end))::BIGINT AS trending_seconds, max(peak_views) AS peak_views,
       date_diff('second', min(published), min(spell_start)) AS seconds_to_trend
FROM {{trending_spells}} LEFT JOIN {{publications}} USING (video_id)
GROUP BY video_id
