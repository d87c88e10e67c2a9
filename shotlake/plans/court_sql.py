"""DuckDB SQL equivalents of the court jobs."""

from shotlake.lake_sql import ACCURACY, IS_THREE, WITH_VIEWS, percent

# Offsets to the six adjacent hex cells, with columns measured in half cells.
_NEIGHBOUR_OFFSETS = "unnest([2, -2, 1, 1, -1, -1]) AS step_across, unnest([0, 0, 1, -1, 1, -1]) AS step_along"
_HALF_COLUMN = "2 * hex_i + abs(hex_j % 2) AS half_column"

HEX_ACCURACY = f"{WITH_VIEWS} SELECT hex_i, hex_j, centre_x, centre_y, {ACCURACY} FROM mapped GROUP BY ALL"

HEX_ACCURACY_SCALE = f"""{WITH_VIEWS},
cells AS (SELECT season, hex_i, hex_j, {ACCURACY} FROM mapped GROUP BY ALL),
ranges AS (
    SELECT season, min(pct) AS min_pct, coalesce(nullif(max(pct), 0), 1) AS max_pct,
        arg_min({percent("made", "attempts", 1)}, pct) AS min_label,
        CASE WHEN max(pct) = 0 THEN '100.0%' ELSE arg_max({percent("made", "attempts", 1)}, pct) END AS max_label
    FROM cells GROUP BY season
)
SELECT season, hex_i, hex_j, pct, min_pct, max_pct,
    CASE WHEN min_pct = max_pct THEN 0.5 ELSE (pct - min_pct) / (max_pct - min_pct) END AS scale_position,
    'Shooting Percentage: ' || {percent("made", "attempts")} || chr(10) || 'Attempts: ' || attempts AS label,
    min_label, max_label
FROM cells JOIN ranges USING (season)
"""

HEX_ACCURACY_BY_PLAYER = f"""{WITH_VIEWS},
cells AS (SELECT player_id, hex_i, hex_j, {ACCURACY} FROM mapped GROUP BY ALL),
ranges AS (SELECT player_id, min(pct) AS low, coalesce(nullif(max(pct), 0), 1) AS high FROM cells GROUP BY ALL)
SELECT cells.*, CASE WHEN low = high THEN 0.5 ELSE (pct - low) / (high - low) END AS scale_position
FROM cells JOIN ranges USING (player_id)
"""

HEX_ZOOM_LEVELS = f"""{WITH_VIEWS}
SELECT radius, hex_i, hex_j, centre_x, centre_y, {ACCURACY}
FROM shots JOIN spot_cells USING (loc_x, loc_y) GROUP BY ALL
"""

HEX_SMOOTHED_ACCURACY = f"""{WITH_VIEWS},
cells AS (SELECT team_id, season, hex_i, hex_j, {_HALF_COLUMN}, {ACCURACY} FROM mapped GROUP BY ALL)
SELECT c.team_id, c.season, c.hex_i, c.hex_j, c.attempts, c.made,
    (c.attempts + coalesce(sum(n.attempts), 0))::BIGINT AS area_attempts,
    (c.made + coalesce(sum(n.made), 0))::BIGINT AS area_made, area_made / area_attempts AS smoothed_pct
FROM (SELECT *, {_NEIGHBOUR_OFFSETS} FROM cells) c
LEFT JOIN cells n ON n.team_id = c.team_id AND n.season = c.season
    AND n.half_column = c.half_column + step_across AND n.hex_j = c.hex_j + step_along
GROUP BY c.team_id, c.season, c.hex_i, c.hex_j, c.attempts, c.made
"""

TEAM_HEX_VERSUS_LEAGUE = f"""{WITH_VIEWS}
SELECT *, attempts / sum(attempts) OVER (PARTITION BY team_id, season) AS shot_share,
    coalesce(sum(attempts) OVER other_teams, 0)::BIGINT AS others_attempts,
    sum(made) OVER other_teams / sum(attempts) OVER other_teams AS others_pct, pct - others_pct AS pct_gap
FROM (SELECT team_id, season, hex_i, hex_j, {ACCURACY} FROM mapped GROUP BY ALL)
WINDOW other_teams AS (
    PARTITION BY season, hex_i, hex_j ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    EXCLUDE CURRENT ROW)
"""

OPPONENT_HEX_ACCURACY = f"""{WITH_VIEWS},
sides AS (
    SELECT * FROM (SELECT DISTINCT game_id, team_id AS defending_team_id FROM shots)
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2
)
SELECT defending_team_id, hex_i, hex_j, {ACCURACY}
FROM mapped JOIN sides USING (game_id) WHERE defending_team_id != team_id GROUP BY ALL
"""

THREE_POINT_HEX_SHIFT = f"""{WITH_VIEWS},
cells AS (
    SELECT *, attempts / sum(attempts) OVER (PARTITION BY season) AS share
    FROM (SELECT season, hex_i, hex_j, {ACCURACY} FROM mapped WHERE {IS_THREE} GROUP BY ALL)
),
earlier AS (SELECT season + 1 AS season, hex_i, hex_j, share AS old_share FROM cells)
SELECT season, hex_i, hex_j, coalesce(attempts, 0) AS attempts, coalesce(made, 0) AS made, pct,
    coalesce(share, 0) AS share,
    CASE WHEN season IN (SELECT season FROM earlier) THEN coalesce(old_share, 0) END AS previous_share
FROM cells FULL JOIN earlier USING (season, hex_i, hex_j)
WHERE season IN (SELECT season FROM cells)
"""

PLAYER_HOT_SPOTS = f"""{WITH_VIEWS}
SELECT player_id,
    row_number() OVER (PARTITION BY player_id ORDER BY pct DESC, attempts DESC, hex_j, hex_i)::INTEGER AS place,
    full_name, hex_i, hex_j, attempts, made, pct
FROM (SELECT player_id, hex_i, hex_j, {ACCURACY} FROM mapped GROUP BY ALL) LEFT JOIN players ON id = player_id
WHERE attempts >= 3 QUALIFY place <= 3
"""

HOT_ZONE_REGIONS = f"""{WITH_VIEWS},
hot AS (
    SELECT *, row_number() OVER (ORDER BY player_id, hex_j, hex_i) AS cell_no
    FROM (SELECT player_id, hex_i, hex_j, {_HALF_COLUMN}, {ACCURACY} FROM mapped GROUP BY ALL)
    QUALIFY made * sum(attempts) OVER (PARTITION BY player_id) > attempts * sum(made) OVER (PARTITION BY player_id)
),
links AS (
    SELECT c.cell_no, n.cell_no AS next_no
    FROM (SELECT *, {_NEIGHBOUR_OFFSETS} FROM hot) c
    JOIN hot n ON n.player_id = c.player_id
        AND n.half_column = c.half_column + step_across AND n.hex_j = c.hex_j + step_along
),
reached (start_no, cell_no) AS (
    SELECT cell_no, cell_no FROM hot WHERE cell_no NOT IN (SELECT cell_no FROM links WHERE next_no < cell_no)
    UNION
    SELECT start_no, next_no FROM reached JOIN links USING (cell_no)
)
SELECT player_id, arg_min(hex_i, cell_no) AS hex_i, arg_min(hex_j, cell_no) AS hex_j, count(*) AS cells,
    sum(attempts)::BIGINT AS attempts, sum(made)::BIGINT AS made
FROM hot JOIN (SELECT cell_no, min(start_no) AS region FROM reached GROUP BY cell_no) USING (cell_no)
GROUP BY player_id, region
"""

SHOT_MAKING_OVER_EXPECTED = f"""{WITH_VIEWS}
SELECT player_id, season, count(*) AS attempts, sum(shot_made_flag)::BIGINT AS made, sum(rate) AS expected_made,
    avg(rate) AS expected_pct, made / nullif(expected_made, 0) AS making_index
FROM (SELECT *, avg(shot_made_flag) OVER (PARTITION BY season, hex_i, hex_j) AS rate FROM mapped)
GROUP BY player_id, season
"""

COURT_ZONE_SUMMARY = f"""{WITH_VIEWS},
zones AS (
    SELECT team_id, season,
        CASE WHEN loc_y >= 418 THEN 'backcourt'
             WHEN loc_y <= 88 AND abs(loc_x::BIGINT) > 217.75 THEN 'corner_three'
             WHEN loc_x ** 2 + loc_y ** 2 > 237.5 ** 2 THEN 'arc_three'
             WHEN loc_x ** 2 + loc_y ** 2 <= 40 ** 2 THEN 'rim'
             WHEN abs(loc_x::BIGINT) <= 80 AND loc_y <= 138 THEN 'paint' ELSE 'mid_range' END AS zone,
        {ACCURACY}
    FROM shots GROUP BY ALL
)
SELECT *, attempts / sum(attempts) OVER (PARTITION BY team_id, season) AS shot_share FROM zones
"""
