"""DuckDB reference queries for the build jobs."""

from shotlake.lake_sql import LOCATION_COLUMNS, SEASON_LABEL, WITH_VIEWS, name_sort_key

BUILD_SHOT_LOCATIONS = f"{WITH_VIEWS} SELECT {LOCATION_COLUMNS} FROM shots"

BUILD_THREE_POINT_SUMMARY = f"{WITH_VIEWS} SELECT * FROM summary"

BUILD_HUSTLE_TABLE = f"""{WITH_VIEWS}
SELECT entity_type, x_id, season, {SEASON_LABEL} AS season_label, contested_shots_3pt FROM hustle
"""

BUILD_CONTESTED_TABLE = f"{WITH_VIEWS} SELECT * FROM contested"

BUILD_PLAYER_DIRECTORY = f"""{WITH_VIEWS}
SELECT *, row_number() OVER (ORDER BY {name_sort_key("last_name")}, id) AS sort_position FROM shooters
"""

BUILD_TEAM_DIRECTORY = f"""
SELECT *, row_number() OVER (ORDER BY {name_sort_key("full_name")}, id) AS sort_position FROM teams
"""

BUILD_ALL_TABLES = f"""{WITH_VIEWS},
described (table_name, row_count, made, attempted, contested) AS (
    SELECT 'teams', count(*), NULL, NULL, NULL FROM teams
    UNION ALL SELECT 'shots_loc', count(*), sum(shot_made_flag), sum(shot_attempted_flag), NULL FROM shots
    UNION ALL SELECT 'summary', count(*), sum(made_3pt), sum(attempted_3pt), NULL FROM summary
    UNION ALL SELECT 'players', count(*), NULL, NULL, NULL FROM shooters
    UNION ALL SELECT 'hustle', count(*), NULL, NULL, sum(contested_shots_3pt) FROM hustle
    UNION ALL
    SELECT 'shots_contested', count(*), sum(made_3pt), sum(attempted_3pt), sum(contested_3pt) FROM contested
)
SELECT table_name, row_count, made::BIGINT AS made_sum, attempted::BIGINT AS attempted_sum,
    contested::BIGINT AS contested_sum
FROM described
"""
