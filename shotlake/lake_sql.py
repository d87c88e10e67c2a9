"""DuckDB SQL definitions of the lake's views, shared by every job's reference query.

The queries read the input tables by name. They favour readability over performance, and deliberately
use different logic from the Spark code that they validate.
"""


def percent(numerator: str, denominator: str, digits: int = 2) -> str:
    """Return SQL that formats a ratio of counts as a percentage, rounded half up."""
    scale = 10**digits
    scaled_pct = f"((2 * 100 * {scale} * abs({numerator}::HUGEINT) + abs({denominator})) // nullif(2 * abs({denominator}), 0))"
    sign = f"CASE WHEN {numerator} / {denominator} < 0 AND {scaled_pct} > 0 THEN '-' ELSE '' END"
    return f"({sign} || {scaled_pct} // {scale} || '.' || lpad(({scaled_pct} % {scale})::VARCHAR, {digits}, '0') || '%')"


def snap_to_zero(value: str) -> str:
    """Return SQL that replaces a value within 1e-9 of zero with 0."""
    return f"CASE WHEN abs({value}) <= 1e-9 THEN 0 ELSE {value} END"


def name_sort_key(name: str) -> str:
    """Return SQL that sorts a name by the default Unicode collation, nulls last."""
    return f"icu_sort_key({name}, 'en') NULLS LAST"


IS_COMPLETE = """player_id IS NOT NULL AND team_id IS NOT NULL AND loc_x IS NOT NULL AND loc_y IS NOT NULL
        AND shot_made_flag IS NOT NULL AND shot_attempted_flag IS NOT NULL"""
IS_THREE = "shot_type = '3PT Field Goal'"
IS_BLANK = r"coalesce(regexp_full_match(search_text, '[\t-\r\x{85}\p{Z}]*'), true)"
LOCATION_COLUMNS = "loc_x, loc_y, shot_made_flag, shot_attempted_flag, player_id, team_id, season, shot_type"
THREE_POINT_SUMS = "sum(shot_made_flag)::BIGINT AS made_3pt, sum(shot_attempted_flag)::BIGINT AS attempted_3pt"
ACCURACY = "count(*) AS attempts, sum(shot_made_flag)::BIGINT AS made, sum(shot_made_flag) / count(*) AS pct"
SEASON_LABEL = "season || '-' || lpad(((season + 1) % 100)::VARCHAR, 2, '0')"
UNNEST_SELECTIONS = """unnest(['season', 'team', 'player']) AS kind,
    unnest([season::BIGINT, team_id, player_id]) AS selected_id"""
TREND = """count(*) AS pairs, sum(made_3pt)::BIGINT AS made_3pt, sum(attempted_3pt)::BIGINT AS attempted_3pt,
    sum(contested_3pt)::BIGINT AS contested_3pt, sum(made_3pt) / nullif(sum(attempted_3pt), 0) AS shot_pct,
    sum(contested_3pt) / nullif(sum(attempted_3pt), 0) AS contest_pct"""

SLOPE = "CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END"
INTERCEPT = "CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END"
R_SQUARED = (
    "CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END"
)
FIT = f"""count(*) AS points, min(x) AS min_x, max(x) AS max_x, {snap_to_zero(SLOPE)} AS slope,
    {snap_to_zero(INTERCEPT)} AS intercept, {snap_to_zero(R_SQUARED)} AS r_squared"""

WITH_VIEWS = f"""
WITH RECURSIVE
shots AS (SELECT * FROM shot_detail WHERE {IS_COMPLETE}),
threes AS (SELECT * FROM shots WHERE {IS_THREE}),
summary AS (
    SELECT 'player' AS entity_type, player_id AS x_id, season, {THREE_POINT_SUMS} FROM threes GROUP BY ALL
    UNION ALL
    SELECT 'team', team_id, season, {THREE_POINT_SUMS} FROM threes GROUP BY ALL
),
hustle AS (
    SELECT 'player' AS entity_type, player_id AS x_id, season, contested_shots_3pt, fetched_at
    FROM hustle_player
    UNION ALL
    SELECT 'team', team_id, season, contested_shots_3pt, fetched_at FROM hustle_team
),
contested AS (
    SELECT summary.*, contested_shots_3pt AS contested_3pt
    FROM summary JOIN hustle USING (entity_type, x_id, season)
    WHERE contested_shots_3pt <= attempted_3pt
),
points AS (
    SELECT *, contested_3pt / attempted_3pt AS x, made_3pt / attempted_3pt AS y
    FROM contested WHERE attempted_3pt > 0
),
trend AS (SELECT season, {TREND} FROM contested GROUP BY season),
shooters AS (SELECT * FROM players WHERE id IN (SELECT x_id FROM summary)),
current_shots AS (
    SELECT * FROM shot_detail
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_id, game_event_id
        ORDER BY landed_at DESC, shot_made_flag DESC NULLS LAST, shot_attempted_flag DESC NULLS LAST,
            loc_x DESC NULLS LAST, loc_y DESC NULLS LAST, player_id DESC NULLS LAST,
            team_id DESC NULLS LAST, season DESC, shot_type DESC NULLS LAST)
),
spots AS (
    SELECT loc_x, loc_y, radius, (loc_x::DOUBLE + 250) * 0.92 / (radius * sqrt(3)) AS u,
        (loc_y::DOUBLE + 52) * 86 / (141 * radius) AS v
    FROM (SELECT DISTINCT loc_x, loc_y, unnest([2, 4, 8]) AS radius FROM shots WHERE loc_y < 418)
),
nearby_cells AS (
    SELECT *, floor(u)::INTEGER + unnest([-1, 0, 1]) AS hex_i, hex_i + abs(hex_j % 2) / 2 AS centre_u
    FROM (SELECT *, floor(v)::INTEGER + unnest([0, 1]) AS hex_j FROM spots)
),
spot_cells AS (
    SELECT loc_x, loc_y, radius, hex_i, hex_j, centre_u * radius * sqrt(3) AS centre_x,
        1.5::DOUBLE * radius * hex_j AS centre_y
    FROM nearby_cells
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loc_x, loc_y, radius ORDER BY (u - centre_u) ** 2 + (v - hex_j) ** 2, hex_i DESC)
),
mapped AS (SELECT * FROM shots JOIN spot_cells USING (loc_x, loc_y) WHERE radius = 4)"""
