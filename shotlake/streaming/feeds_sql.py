"""DuckDB SQL for the expected merged hustle feeds after all input has been processed."""

from shotlake.lake_sql import WITH_VIEWS

STREAM_HUSTLE_UPSERT = f"""{WITH_VIEWS}
SELECT entity_type, x_id, season,
    first(contested_shots_3pt ORDER BY fetched_at DESC, contested_shots_3pt DESC NULLS LAST)
        AS contested_shots_3pt,
    count(DISTINCT fetched_at) AS fetches
FROM hustle WHERE x_id IS NOT NULL GROUP BY entity_type, x_id, season
"""
