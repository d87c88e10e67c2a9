"""DuckDB SQL equivalents of the search and selection jobs."""

from shotlake.lake_sql import (
    ACCURACY,
    UNNEST_SELECTIONS,
    FIT,
    IS_BLANK,
    IS_THREE,
    SEASON_LABEL,
    TREND,
    WITH_VIEWS,
    name_sort_key,
    snap_to_zero,
)

_WITH_PICKS = f"""{WITH_VIEWS},
picks AS (
    SELECT selection_id,
        CASE WHEN starts_with(token, 'year-') THEN 'season' WHEN t.id IS NOT NULL THEN 'team'
             WHEN p.id IS NOT NULL THEN 'player' ELSE 'all' END AS kind,
        CASE WHEN regexp_full_match(token, 'year-[0-9]{{1,9}}') THEN try_cast(substr(token, 6) AS BIGINT)
             ELSE coalesce(t.id, p.id) END AS selected_id,
        CASE kind WHEN 'team' THEN t.full_name WHEN 'player' THEN p.full_name
             ELSE 'Season ' || selected_id END AS full_name
    FROM page_selections
    LEFT JOIN teams t ON token = t.id::VARCHAR
    LEFT JOIN shooters p ON token = p.id::VARCHAR
)"""

AVAILABLE_SEASONS = f"""{WITH_VIEWS}
SELECT season, 'year-' || season AS token, 'Season ' || season AS full_name, {SEASON_LABEL} AS season_label
FROM trend
"""

SEARCH_SUGGESTIONS = f"""{WITH_VIEWS},
candidates AS (
    SELECT 1 AS section, 'team' AS kind, id::VARCHAR AS token, full_name,
        row_number() OVER (ORDER BY {name_sort_key("full_name")}, id) AS place
    FROM teams
    UNION ALL
    SELECT 2, 'player', id::VARCHAR, full_name, row_number() OVER (ORDER BY {name_sort_key("last_name")}, id)
    FROM shooters
    UNION ALL
    SELECT 3, 'season', 'year-' || season, 'Season ' || season, season FROM trend
)
SELECT search_text, kind, token, full_name,
    row_number() OVER (PARTITION BY search_text ORDER BY section, place) AS sort_position
FROM (SELECT DISTINCT search_text FROM page_searches WHERE NOT {IS_BLANK})
JOIN candidates ON contains(lower(full_name), lower(search_text))
"""

RESOLVE_SELECTIONS = f"""{_WITH_PICKS}
SELECT *,
    CASE kind WHEN 'team' THEN 'https://img.example/logos/' || selected_id || '.svg'
         WHEN 'player' THEN 'https://img.example/headshots/' || selected_id || '.png'
         ELSE 'https://img.example/default.jpg' END AS image_url
FROM picks
"""

CROSS_FILTER_SELECTIONS = f"""{_WITH_PICKS},
pair_totals AS (
    SELECT kind, id, count(*) AS pairs, sum(made_3pt) AS made, sum(attempted_3pt) AS attempted,
        sum(contested_3pt) AS contested
    FROM (SELECT *, unnest(['season', 'team', 'player', 'all']) AS kind, unnest([season, x_id, x_id, 0]) AS id
          FROM contested)
    GROUP BY ALL
),
shot_totals AS (
    SELECT kind, id, count(*) AS shots, sum(shot_made_flag) AS makes
    FROM (SELECT *, unnest(['season', 'team', 'player', 'all']) AS kind,
              unnest([season, team_id, player_id, 0]) AS id
          FROM shots)
    GROUP BY ALL
)
SELECT selection_id, kind, coalesce(pairs, 0) AS pair_rows, coalesce(made, 0)::BIGINT AS made_3pt,
    coalesce(attempted, 0)::BIGINT AS attempted_3pt, coalesce(contested, 0)::BIGINT AS contested_3pt,
    coalesce(shots, 0) AS shot_rows, coalesce(makes, 0)::BIGINT AS shots_made
FROM (SELECT *, CASE WHEN kind = 'all' THEN 0 ELSE selected_id END AS id FROM picks)
LEFT JOIN pair_totals USING (kind, id)
LEFT JOIN shot_totals USING (kind, id)
"""

SHOT_TOTALS_CUBE = f"""{WITH_VIEWS}
SELECT season, team_id, player_id, count(*) AS shots, sum(shot_made_flag)::BIGINT AS made,
    coalesce(sum(shot_made_flag) FILTER ({IS_THREE}), 0)::BIGINT AS made_3pt,
    coalesce(sum(shot_attempted_flag) FILTER ({IS_THREE}), 0)::BIGINT AS attempted_3pt,
    made_3pt / nullif(attempted_3pt, 0) AS shot_pct, attempted_3pt / count(*) AS three_rate
FROM shots GROUP BY CUBE (season, team_id, player_id) HAVING count(*) > 0
"""

WITH_SELECTED_PAIRS = f"""{WITH_VIEWS},
selected_pairs AS (
    SELECT 'all' AS kind, NULL::BIGINT AS selected_id, * FROM contested
    UNION ALL SELECT 'season', season, * FROM contested
    UNION ALL SELECT 'team', x_id, * FROM contested WHERE x_id IN (SELECT id FROM teams)
    UNION ALL SELECT 'player', x_id, * FROM contested WHERE x_id IN (SELECT id FROM players EXCEPT SELECT id FROM teams)
)"""

SELECTION_SEASON_TRENDS = f"""{WITH_SELECTED_PAIRS}
SELECT kind, selected_id, season, {TREND} FROM selected_pairs GROUP BY kind, selected_id, season
"""

SELECTION_EFFICIENCY_FITS = f"""{WITH_SELECTED_PAIRS},
fits AS (
    SELECT kind, selected_id, {FIT}
    FROM (SELECT *, contested_3pt / attempted_3pt AS x, made_3pt / attempted_3pt AS y FROM selected_pairs)
    WHERE attempted_3pt > 0 GROUP BY kind, selected_id
)
SELECT kind, selected_id, points, slope, r_squared, min_x, {snap_to_zero("intercept + slope * min_x")} AS start_y,
    max_x, {snap_to_zero("intercept + slope * max_x")} AS end_y
FROM fits
"""

SELECTION_COURT_MAPS = f"""{WITH_VIEWS},
cells AS (
    SELECT kind, selected_id, hex_i, hex_j, {ACCURACY} FROM (SELECT *, {UNNEST_SELECTIONS} FROM mapped) GROUP BY ALL
),
ranges AS (SELECT kind, selected_id, min(pct) AS low, coalesce(nullif(max(pct), 0), 1) AS high FROM cells GROUP BY ALL)
SELECT cells.*, CASE WHEN low = high THEN 0.5 ELSE (pct - low) / (high - low) END AS scale_position
FROM cells JOIN ranges USING (kind, selected_id)
"""

INDEXED_SEARCH_SUGGESTIONS = SEARCH_SUGGESTIONS
