-- Each document's size and its source's target. Round by round, sources above three times their size are fixed at
-- that, and the others share the rest by weight.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT sum(source_size) / sum(weight) AS level FROM sources
    UNION
    SELECT (sum(source_size) - sum(if(level * weight > 3 * source_size, 3 * source_size, 0)))
           / sum(if(level * weight > 3 * source_size, 0, weight))
    FROM levels, sources
    GROUP BY level
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
