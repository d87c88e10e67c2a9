"""DuckDB SQL for the expected corrected totals after all input has been processed."""

from shotlake.lake_sql import IS_COMPLETE, IS_THREE, THREE_POINT_SUMS, WITH_VIEWS

STREAM_CORRECTED_TOTALS = f"""{WITH_VIEWS}
SELECT player_id, season, count(*) AS threes, {THREE_POINT_SUMS}
FROM current_shots WHERE {IS_THREE} AND {IS_COMPLETE} GROUP BY ALL
"""
