"""DuckDB SQL equivalents of the maintenance jobs that do not parse CSV."""

from shotlake.lake_sql import (
    IS_COMPLETE,
    IS_THREE,
    LOCATION_COLUMNS,
    THREE_POINT_SUMS,
    WITH_VIEWS,
)

LATEST_SHOT_VERSIONS = f"""{WITH_VIEWS},
variants AS (SELECT game_id, game_event_id, {LOCATION_COLUMNS}, count(*) AS copies FROM shot_detail GROUP BY ALL),
histories AS (
    SELECT game_id, game_event_id, sum(copies)::BIGINT AS versions, count(*) > 1 AS corrected
    FROM variants GROUP BY ALL
)
SELECT game_id, game_event_id, {LOCATION_COLUMNS}, versions, corrected
FROM current_shots JOIN histories USING (game_id, game_event_id)
"""

RECONCILE_LATEST_VERSIONS = f"""{WITH_VIEWS},
current_threes AS (SELECT * FROM current_shots WHERE {IS_THREE} AND {IS_COMPLETE}),
current_totals AS (
    SELECT 'player' AS entity_type, player_id AS x_id, season, {THREE_POINT_SUMS}
    FROM current_threes GROUP BY ALL
    UNION ALL
    SELECT 'team', team_id, season, {THREE_POINT_SUMS} FROM current_threes GROUP BY ALL
),
current_counts AS (
    SELECT * FROM hustle
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity_type, x_id, season ORDER BY fetched_at DESC, contested_shots_3pt DESC NULLS LAST)
)
SELECT current_totals.*, contested_shots_3pt AS contested_3pt
FROM current_totals JOIN current_counts USING (entity_type, x_id, season)
WHERE contested_shots_3pt <= attempted_3pt
"""

INCREMENTAL_SUMMARY_MERGE = f"""{WITH_VIEWS}
SELECT entity_type, x_id, season, {THREE_POINT_SUMS},
    min(year(landed_at))::INTEGER AS first_batch, max(year(landed_at))::INTEGER AS last_batch
FROM (SELECT *, unnest(['player', 'team']) AS entity_type, unnest([player_id, team_id]) AS x_id FROM threes)
GROUP BY ALL
"""
