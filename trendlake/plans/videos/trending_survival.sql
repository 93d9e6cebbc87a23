WITH spells AS (
    SELECT date_diff('second', spell_start, spell_end) // 3600 AS hours,
           spell_end + INTERVAL 3 HOUR
               <= (SELECT max(least(observed_at, processing_time)) FROM {{observations}}) AS is_over
    FROM {{trending_spells}}
    QUALIFY spell_start - INTERVAL 3 HOUR >= min(spell_start) OVER ()
), lengths AS (
    SELECT *, (SELECT count(*) FROM spells WHERE spells.hours >= counted.hours) AS at_risk
    FROM (
        SELECT hours, count(*) FILTER (is_over) AS ended, count(*) FILTER (NOT is_over) AS censored
        FROM spells
        GROUP BY ALL) counted
)
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY hours) AS survival
FROM lengths
