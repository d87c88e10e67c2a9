"""DuckDB reference queries over the ``documents`` and ``labels`` views, for corpus job outputs expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

WORDS_PER_DOCUMENT_AND_SOURCE = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(len({_WORDS})) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

# Evaluates every filter permutation by brute force, so it needs no Shapley coalitions or formulas.
FILTER_STEPS_IN_EVERY_ORDER = f"""
WITH measured AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body, {_WORDS} AS words FROM documents
),
failed AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS fails
    FROM measured
),
marks AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
kinds AS (SELECT part, fails, good, toxic, count(*) AS n FROM failed LEFT JOIN marks USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
),
fates AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_position([contains(fails, x) FOR x IN string_split(filter_order, '')], true), 6) AS removed_at
    FROM kinds, steps
),
counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(removed_at > step, n, 0))::BIGINT AS kept,
        sum(if(removed_at = step, n, 0))::BIGINT AS removed,
        sum(if(removed_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
        sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
        sum(if(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
