"""DuckDB reference queries for the audit jobs."""

from shotlake.lake_sql import IS_COMPLETE, IS_THREE, WITH_VIEWS

SHOT_QUALITY_PROFILE = f"""
WITH different AS (SELECT season, count(*) AS whole_rows FROM (SELECT DISTINCT * FROM shot_detail) GROUP BY ALL)
SELECT season, count(*) AS row_count, count(DISTINCT (game_id, game_event_id)) AS distinct_shots,
    count(*) - any_value(whole_rows) AS exact_repeats,
    count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete,
    count(*) FILTER (coalesce(shot_type, '') NOT IN ('2PT Field Goal', '3PT Field Goal')) AS odd_type,
    count(*) FILTER (shot_attempted_flag = 0) AS voided,
    count(*) FILTER (loc_x IS NOT NULL AND loc_y IS NOT NULL
        AND (loc_x < -250 OR loc_x > 250 OR loc_y < -52 OR loc_y > 888)) AS off_court,
    count(*) FILTER ({IS_THREE} AND loc_x ** 2 + loc_y ** 2 < 217.75 ** 2) AS short_threes
FROM shot_detail JOIN different USING (season) GROUP BY season
"""

UNKNOWN_ENTITY_IDS = f"""{WITH_VIEWS},
uses AS (
    SELECT 'player' AS entity_type, player_id AS x_id, 'shot' AS place FROM shot_detail
    UNION ALL SELECT 'team', team_id, 'shot' FROM shot_detail
    UNION ALL SELECT entity_type, x_id, 'feed' FROM hustle
),
judged AS (
    SELECT *, x_id IN (SELECT id FROM players) AS is_player, x_id IN (SELECT id FROM teams) AS is_team
    FROM uses WHERE x_id IS NOT NULL
)
SELECT entity_type, x_id,
    CASE WHEN is_player AND is_team THEN 'ambiguous' WHEN is_player OR is_team THEN 'wrong_kind'
         ELSE 'unknown' END AS problem,
    count(*) FILTER (place = 'shot') AS shot_rows, count(*) FILTER (place = 'feed') AS feed_rows
FROM judged
WHERE is_player != (entity_type = 'player') OR is_team != (entity_type = 'team')
GROUP BY ALL
"""

RECONCILIATION_AUDIT = f"""{WITH_VIEWS}
SELECT entity_type, x_id, season, made_3pt, attempted_3pt, contested_shots_3pt AS contested_3pt,
    CASE WHEN made_3pt IS NULL THEN 'no_threes' WHEN fetched_at IS NULL THEN 'no_feed_row'
         WHEN contested_shots_3pt IS NULL THEN 'null_count'
         WHEN contested_shots_3pt > attempted_3pt THEN 'exceeds_attempts' ELSE 'kept' END AS outcome
FROM summary FULL JOIN hustle USING (entity_type, x_id, season)
"""

HUSTLE_FEED_AGREEMENT = """
WITH by_player AS (
    SELECT * FROM hustle_player
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND contested_shots_3pt IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY player_id, season ORDER BY fetched_at DESC, contested_shots_3pt DESC, team_id DESC)
),
by_team AS (
    SELECT * FROM hustle_team WHERE team_id IS NOT NULL AND contested_shots_3pt IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY team_id, season ORDER BY fetched_at DESC, contested_shots_3pt DESC)
)
SELECT team_id, season, any_value(t.contested_shots_3pt) AS team_count, count(player_id) AS player_rows,
    sum(p.contested_shots_3pt)::BIGINT AS player_sum, team_count - player_sum AS gap
FROM by_team t FULL JOIN by_player p USING (team_id, season)
GROUP BY team_id, season
"""
