"""DuckDB SQL equivalents of the ingest jobs that do not parse CSV or JSON or extract archives."""

_WITH_ENTRIES = """
WITH entries AS (
    SELECT source_id, line_no, split_part(line_text, '=', 1) AS name,
        substr(line_text, strpos(line_text, '=') + 1) AS url,
        line_no < max(line_no) OVER (PARTITION BY source_id, split_part(line_text, '=', 1)) AS superseded
    FROM manifest_lines WHERE contains(line_text, '=')
),
listed AS (SELECT * FROM entries WHERE NOT superseded)"""

PARSE_MANIFEST = rf"""{_WITH_ENTRIES}
SELECT source_id, line_no,
    CASE WHEN line_text IS NULL OR regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
         WHEN name IS NULL THEN 'malformed' ELSE 'entry' END AS status,
    name, url, superseded
FROM manifest_lines LEFT JOIN entries USING (source_id, line_no)
"""

PLAN_ARCHIVE_REQUESTS = f"""{_WITH_ENTRIES},
stems (request_no, stem, first_season, last_season) AS (
    VALUES (1, 'shotdetail_', 2014, 2024),
        (2, 'shotdetail_po_', 1996, 2022), (2, 'pbpstats_po_', 1996, 2022),
        (3, 'wnba_shotdetail_', 2014, 2024), (3, 'wnba_shotdetail_po_', 2014, 2024)
),
requested AS (
    SELECT list({{'request_no': request_no, 'name': stem || season, 'season': season::INTEGER}}) AS archives
    FROM (SELECT *, unnest(generate_series(first_season, last_season)) AS season FROM stems)
),
planned AS (
    SELECT source_id, unnest((SELECT archives FROM requested), recursive := true)
    FROM (SELECT DISTINCT source_id FROM manifest_lines)
)
SELECT source_id, request_no, name, season, line_no IS NOT NULL AS listed, url
FROM planned LEFT JOIN listed USING (source_id, name)
"""

MIRROR_SEASON_ARCHIVES = f"""{_WITH_ENTRIES}
SELECT source_id, name, url, CASE WHEN payload IS NULL THEN 'not_found' ELSE 'stored' END AS status,
    CASE WHEN payload IS NOT NULL THEN name || '.tar.xz' END AS file_name,
    octet_length(payload) AS archive_bytes, sha256(payload) AS archive_sha256
FROM listed LEFT JOIN season_archives USING (url)
WHERE regexp_full_match(name, '(datanba|nbastats|pbpstats|shotdetail|cdnnba|nbastatsv3)_[0-9]{{4}}')
    AND right(name, 4) BETWEEN '1996' AND '2022'
"""

CHECK_SEASON_COVERAGE = """
WITH wanted AS (
    SELECT delivery_id, unnest(range(2014, 2025))::INTEGER AS season
    FROM (SELECT DISTINCT delivery_id FROM season_files)
),
newest AS (
    SELECT w.delivery_id, season, count(file_id) OVER slot AS files, file_id,
        CASE WHEN file_id IS NULL THEN 'missing' WHEN length(body) > 0 THEN 'present' ELSE 'empty' END AS status
    FROM wanted w
    LEFT JOIN season_files f ON f.delivery_id = w.delivery_id AND file_name = 'shotdetail_' || season || '.csv'
    WINDOW slot AS (PARTITION BY w.delivery_id, season)
    QUALIFY row_number() OVER (slot ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT *, bool_and(status = 'present') OVER (PARTITION BY delivery_id) AS delivery_ready FROM newest
"""
