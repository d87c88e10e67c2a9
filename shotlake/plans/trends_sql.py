"""DuckDB SQL equivalents of the trend jobs."""

from shotlake.lake_sql import IS_THREE, THREE_POINT_SUMS, WITH_VIEWS, percent

_POOLED_RATES = """sum(made_3pt) / nullif(sum(attempted_3pt), 0) AS shot_pct,
    sum(contested_3pt) / nullif(sum(attempted_3pt), 0) AS contest_pct"""

SEASON_TREND = f"""{WITH_VIEWS}
SELECT * EXCLUDE (pairs),
    'Year: ' || season || chr(10) || '3PT Shooting Percentage: '
        || {percent("made_3pt", "attempted_3pt")} AS shot_label,
    'Year: ' || season || chr(10) || 'Contested 3PT Shooting Percentage: '
        || {percent("contested_3pt", "attempted_3pt")} AS contest_label
FROM trend
"""

SEASON_TREND_BY_ENTITY_TYPE = f"""{WITH_VIEWS},
rates AS (SELECT season, entity_type, count(*) AS pairs, {_POOLED_RATES} FROM contested GROUP BY ALL),
covered AS (
    SELECT season, entity_type, sum(attempted_3pt) AS attempts
    FROM (SELECT DISTINCT season, entity_type, x_id, attempted_3pt FROM contested) GROUP BY ALL
),
everything AS (SELECT season, entity_type, sum(attempted_3pt)::BIGINT AS all_attempts FROM summary GROUP BY ALL)
SELECT season, entity_type, coalesce(pairs, 0) AS pairs, shot_pct, contest_pct, all_attempts,
    coalesce(attempts, 0)::BIGINT AS covered_attempts, covered_attempts / nullif(all_attempts, 0) AS coverage
FROM everything LEFT JOIN rates USING (season, entity_type) LEFT JOIN covered USING (season, entity_type)
"""

ENTITY_TREND_CHANGES = f"""{WITH_VIEWS}
SELECT *, lag(season) OVER career AS previous_season, shot_pct - lag(shot_pct) OVER career AS shot_pct_change,
    contest_pct - lag(contest_pct) OVER career AS contest_pct_change
FROM (SELECT entity_type, x_id, season, {_POOLED_RATES} FROM contested GROUP BY ALL)
WINDOW career AS (PARTITION BY entity_type, x_id ORDER BY season)
"""

THREE_POINT_LEADERS = f"""{WITH_VIEWS}
SELECT season, entity_type,
    row_number() OVER (
        PARTITION BY season, entity_type ORDER BY made_3pt DESC, attempted_3pt, x_id)::INTEGER AS place,
    x_id, CASE entity_type WHEN 'player' THEN p.full_name ELSE t.full_name END AS full_name,
    made_3pt, attempted_3pt, made_3pt / nullif(attempted_3pt, 0) AS shot_pct
FROM summary LEFT JOIN players p ON p.id = x_id LEFT JOIN teams t ON t.id = x_id
QUALIFY place <= 10
"""

SEASON_TO_DATE_TREND = f"""{WITH_VIEWS}
SELECT *, (sum(made_3pt) OVER so_far)::BIGINT AS made_to_date,
    (sum(attempted_3pt) OVER so_far)::BIGINT AS attempted_to_date,
    made_to_date / nullif(attempted_to_date, 0) AS pct_to_date
FROM (SELECT team_id, season, game_date, {THREE_POINT_SUMS} FROM threes GROUP BY ALL)
WINDOW so_far AS (PARTITION BY team_id, season ORDER BY game_date)
"""

ROLLING_THREE_POINT_FORM = f"""{WITH_VIEWS}
SELECT player_id, row_number() OVER recent AS shot_no, game_id, game_event_id,
    (count(*) OVER recent)::INTEGER AS window_shots, (sum(shot_made_flag) OVER recent)::BIGINT AS window_made,
    window_made / window_shots AS form_pct
FROM threes
WINDOW recent AS (
    PARTITION BY player_id ORDER BY game_date, game_id, game_event_id, landed_at, shot_made_flag
    ROWS 99 PRECEDING)
"""

PLAYER_TEAM_STINTS = f"""{WITH_VIEWS},
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY player_id, season ORDER BY game_date, game_id, team_id) AS game_no,
        game_no - dense_rank() OVER (PARTITION BY player_id, season, team_id ORDER BY game_date, game_id) AS run
    FROM shots
)
SELECT player_id, season,
    row_number() OVER (PARTITION BY player_id, season ORDER BY min(game_no))::INTEGER AS stint_no, team_id,
    min(game_date) AS first_date, max(game_date) AS last_date, count(DISTINCT game_no) AS games,
    count(*) AS shots, coalesce(sum(shot_made_flag) FILTER ({IS_THREE}), 0)::BIGINT AS made_3pt,
    coalesce(sum(shot_attempted_flag) FILTER ({IS_THREE}), 0)::BIGINT AS attempted_3pt
FROM numbered GROUP BY player_id, season, team_id, run
"""
