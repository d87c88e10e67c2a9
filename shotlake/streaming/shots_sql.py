"""DuckDB SQL for the expected results of the shot streaming jobs after all input has been processed."""

from shotlake.lake_sql import ACCURACY, LOCATION_COLUMNS, WITH_VIEWS

STREAM_SHOT_LOCATIONS = (
    f"{WITH_VIEWS} SELECT game_id, game_event_id, {LOCATION_COLUMNS} FROM shots"
)

STREAM_THREE_POINT_SUMMARY = f"{WITH_VIEWS} SELECT *, made_3pt / nullif(attempted_3pt, 0) AS shot_pct FROM summary"

STREAM_SEASON_TREND = f"{WITH_VIEWS} SELECT * FROM trend"

STREAM_HEX_ACCURACY = (
    f"{WITH_VIEWS} SELECT season, hex_i, hex_j, {ACCURACY} FROM mapped GROUP BY ALL"
)

STREAM_WEEKLY_TEAM_ACCURACY = f"""{WITH_VIEWS}
SELECT team_id, date_trunc('week', game_date)::DATE AS week_start,
    coalesce(sum(shot_made_flag) FILTER (NOT late), 0)::BIGINT AS made_3pt,
    coalesce(sum(shot_attempted_flag) FILTER (NOT late), 0)::BIGINT AS attempted_3pt,
    made_3pt / nullif(attempted_3pt, 0) AS shot_pct, count(*) FILTER (late) AS late_rows
FROM (SELECT *, landed_at::DATE - game_date > 7 AS late FROM threes)
GROUP BY team_id, week_start
"""
