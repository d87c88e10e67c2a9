"""DuckDB SQL equivalents of the publishing jobs."""

from shotlake.lake_sql import (
    ACCURACY,
    UNNEST_SELECTIONS,
    INTERCEPT,
    LOCATION_COLUMNS,
    SLOPE,
    WITH_VIEWS,
    snap_to_zero,
)
from shotlake.plans.build_sql import BUILD_ALL_TABLES
from shotlake.plans.page_sql import WITH_SELECTED_PAIRS

EXPORT_AND_RELOAD_SHOT_CSV = f"""{WITH_VIEWS}
SELECT * REPLACE (nullif(shot_type, '') AS shot_type) FROM (SELECT {LOCATION_COLUMNS} FROM shots)
"""

EXPORT_PAGE_TABLES = BUILD_ALL_TABLES

EXPORT_SELECTION_SHOTS = f"""{WITH_VIEWS}
SELECT {UNNEST_SELECTIONS}, (loc_x::DOUBLE + 250) * 460 / 500 AS map_x, (loc_y::DOUBLE + 52) * 860 / 940 AS map_y,
    shot_made_flag AS made, shot_attempted_flag AS attempted
FROM shots WHERE loc_y < 418
"""

PUBLISH_OVERVIEW_REPORT = f"""{WITH_VIEWS},
line AS (SELECT {SLOPE} AS slope, {INTERCEPT} AS intercept, [min(x), max(x)] AS ends FROM points),
line_ends AS (SELECT unnest(['fit_start', 'fit_end']) AS chart, unnest(ends) AS x, slope, intercept FROM line),
charts AS (
    SELECT 'point' AS chart, entity_type, x_id, season, attempted_3pt AS attempts,
        made_3pt / nullif(attempted_3pt, 0) AS shot_pct, contested_3pt / nullif(attempted_3pt, 0) AS contest_pct
    FROM contested
    UNION ALL BY NAME
    SELECT 'trend' AS chart, season, attempted_3pt AS attempts, shot_pct, contest_pct FROM trend
    UNION ALL BY NAME
    SELECT chart, intercept + slope * x AS shot_pct, x AS contest_pct FROM line_ends WHERE slope IS NOT NULL
    UNION ALL BY NAME
    SELECT 'cell' AS chart, hex_i, hex_j, count(*) AS attempts, avg(shot_made_flag) AS shot_pct
    FROM mapped GROUP BY ALL
)
SELECT chart, entity_type, x_id, season, hex_i, hex_j, attempts, shot_pct, contest_pct FROM charts
"""

PUBLISH_SELECTION_REPORTS = f"""{WITH_VIEWS},
offered AS (
    SELECT 'team' AS kind, id AS selected_id FROM teams
    UNION ALL SELECT 'player', id FROM shooters WHERE id NOT IN (SELECT id FROM teams)
    UNION ALL SELECT DISTINCT 'season', season FROM contested
),
selected_pairs AS (
    SELECT *, contested_3pt / CASE WHEN attempted_3pt > 0 THEN attempted_3pt END AS x,
        made_3pt / CASE WHEN attempted_3pt > 0 THEN attempted_3pt END AS y
    FROM offered JOIN contested ON selected_id = CASE WHEN kind = 'season' THEN season ELSE x_id END
),
fits AS (
    SELECT kind, selected_id, count(DISTINCT season) AS seasons, count(x) AS points, {SLOPE} AS slope
    FROM selected_pairs GROUP BY ALL
),
selected_cells AS (
    SELECT kind, selected_id, hex_i, hex_j, {ACCURACY} FROM (SELECT *, {UNNEST_SELECTIONS} FROM mapped) GROUP BY ALL
),
maps AS (
    SELECT kind, selected_id, sum(attempts) AS shots, count(*) AS cells, min(pct) AS low, max(pct) AS high
    FROM selected_cells GROUP BY ALL
)
SELECT kind, selected_id, coalesce(seasons, 0) AS trend_seasons, coalesce(points, 0) AS points,
    {snap_to_zero("slope")} AS slope, coalesce(shots, 0)::BIGINT AS mapped_shots, coalesce(cells, 0) AS cells,
    coalesce(low, 0) AS min_pct, coalesce(nullif(high, 0), 1) AS max_pct
FROM offered LEFT JOIN fits USING (kind, selected_id) LEFT JOIN maps USING (kind, selected_id)
"""

SELECTION_SCATTER_CHARTS = f"""{WITH_SELECTED_PAIRS},
selected_points AS (
    SELECT *, contested_3pt / attempted_3pt AS x, made_3pt / attempted_3pt AS y
    FROM selected_pairs WHERE attempted_3pt > 0
),
lined AS (
    SELECT *, CASE WHEN min(x) OVER own < max(x) OVER own
        THEN regr_intercept(y, x) OVER own + x * regr_slope(y, x) OVER own END AS line
    FROM selected_points WINDOW own AS (PARTITION BY kind, selected_id)
)
SELECT kind, selected_id, entity_type, x_id, season,
    CASE WHEN p.id IS NULL THEN t.full_name ELSE p.full_name END AS full_name,
    x AS contest_pct, y AS shot_pct, {snap_to_zero("line")} AS line_pct,
    (SELECT max(x) FROM points) AS axis_max_x, (SELECT max(y) FROM points) AS axis_max_y
FROM lined LEFT JOIN players p ON p.id = x_id LEFT JOIN teams t ON t.id = x_id
"""
