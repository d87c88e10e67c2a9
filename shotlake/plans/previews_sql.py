"""DuckDB SQL equivalent of the only preview job with an exact result."""

from shotlake.lake_sql import WITH_VIEWS

FREQUENT_SHOT_SPOTS = f"""{WITH_VIEWS}
SELECT season, loc_x, loc_y, (sum(count(*)) OVER (PARTITION BY season))::BIGINT AS season_shots,
    count(*) AS estimated_shots
FROM shots GROUP BY season, loc_x, loc_y QUALIFY estimated_shots * 1000 >= season_shots
"""
