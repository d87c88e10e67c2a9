"""DuckDB SQL equivalents of the efficiency jobs that have a closed-form solution."""

from shotlake.lake_sql import (
    FIT,
    INTERCEPT,
    R_SQUARED,
    SLOPE,
    WITH_VIEWS,
    percent,
    snap_to_zero,
)

_NAME_JOINS = "LEFT JOIN players p ON p.id = x_id LEFT JOIN teams t ON t.id = x_id"

EFFICIENCY_POINTS = f"""{WITH_VIEWS}
SELECT entity_type, x_id, season, made_3pt / nullif(attempted_3pt, 0) AS shot_pct,
    contested_3pt / nullif(attempted_3pt, 0) AS contest_pct,
    CASE WHEN p.id IS NOT NULL THEN 'player' WHEN t.id IS NOT NULL THEN 'team' END AS named_as,
    CASE WHEN p.id IS NOT NULL THEN p.full_name ELSE t.full_name END AS full_name
FROM contested {_NAME_JOINS}
"""

EFFICIENCY_POINT_LABELS = f"""{WITH_VIEWS}
SELECT entity_type, x_id, season, concat_ws(chr(10),
    CASE WHEN p.id IS NOT NULL THEN 'Player: ' || coalesce(p.full_name, '') ELSE 'Team: ' || t.full_name END,
    'Season: ' || season,
    CASE WHEN coalesce(p.id, t.id) IS NULL THEN 'Shot Efficiency: ' ELSE '3PT Shooting Efficiency: ' END
        || {percent("made_3pt", "attempted_3pt")},
    'Contest Percentage: ' || {percent("contested_3pt", "attempted_3pt")}) AS label
FROM points {_NAME_JOINS}
"""

EFFICIENCY_FIT = f"""{WITH_VIEWS}
SELECT points, min_x, max_x, max_y, slope, intercept, intercept + slope * min_x AS start_y,
    intercept + slope * max_x AS end_y, r_squared,
    printf('Slope: %.2f, R-squared: %.2f', slope, r_squared) AS caption
FROM (SELECT {FIT}, max(y) AS max_y FROM points)
"""

EFFICIENCY_FIT_BY_SEASON = (
    f"{WITH_VIEWS} SELECT season, {FIT} FROM points GROUP BY season"
)

EFFICIENCY_FIT_BY_ENTITY = f"{WITH_VIEWS} SELECT entity_type, x_id, {FIT} FROM points GROUP BY entity_type, x_id"

EFFICIENCY_RESIDUALS = f"""{WITH_VIEWS}
SELECT entity_type, x_id, season, attempted_3pt, x AS contest_pct, y AS shot_pct,
    {snap_to_zero("intercept + slope * x")} AS expected_pct,
    {snap_to_zero("y - intercept - slope * x")} AS residual
FROM points JOIN (SELECT season, {FIT} FROM points GROUP BY season) USING (season)
"""

WEIGHTED_EFFICIENCY_FIT = f"""{WITH_VIEWS}
SELECT entity_type, count(*) FILTER (attempt = 0) AS points, count(*) AS attempts, {SLOPE} AS slope,
    {INTERCEPT} AS intercept, {R_SQUARED} AS r_squared
FROM (SELECT *, unnest(range(attempted_3pt)) AS attempt FROM points)
GROUP BY entity_type
"""

ACCURACY_BY_CONTEST_BAND = f"""{WITH_VIEWS}
SELECT entity_type, least(floor(10 * contested_3pt / attempted_3pt), 9)::INTEGER AS band, count(*) AS points,
    sum(made_3pt)::BIGINT AS made_3pt, sum(attempted_3pt)::BIGINT AS attempted_3pt,
    sum(made_3pt) / sum(attempted_3pt) AS pooled_pct, median(y) AS median_pct
FROM points GROUP BY entity_type, band
"""
