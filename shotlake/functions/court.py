"""Court geometry: distances, zones and the scale of the court map."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Court boundaries and markings, in tenths of a foot from the basket.
COURT_X = (-250, 250)
COURT_Y = (-52, 888)
HALF_COURT_Y = 418
CORNER_THREE_X = 217.75
CORNER_THREE_END_Y = 88
ARC_RADIUS = 237.5
RIM_RADIUS = 40
PAINT_HALF_WIDTH = 80
PAINT_END_Y = 138
UNITS_PER_FOOT = 10

# Extent of the full court on the rendered map, in pixels. The two axes are scaled slightly differently.
MAP_X = (0, 460)
MAP_Y = (0, 860)


def linear_scale(
    value: str, domain: tuple[float, float], extent: tuple[float, float]
) -> str:
    """Return SQL that linearly maps ``value`` from ``domain`` to ``extent``, without clamping."""
    return f"((double({value}) - ({domain[0]})) * {extent[1] - extent[0]} / {domain[1] - domain[0]} + {extent[0]})"


# SQL for a shot's position on the map, and for its distance from the basket in court units.
X_ON_MAP = linear_scale("loc_x", COURT_X, MAP_X)
Y_ON_MAP = linear_scale("loc_y", COURT_Y, MAP_Y)
_DISTANCE = "sqrt(double(loc_x) * loc_x + double(loc_y) * loc_y)"


def basket_distance() -> Column:
    """Return a shot's distance from the basket in court units."""
    return expr(_DISTANCE)


def distance_in_feet() -> Column:
    """Return a shot's distance from the basket in feet."""
    return basket_distance() / UNITS_PER_FOOT


def is_on_court() -> Column:
    """Check whether a shot is within the court boundaries (inclusive)."""
    return col("loc_x").between(*COURT_X) & col("loc_y").between(*COURT_Y)


def court_zone() -> Column:
    """Classify a shot into a court zone by its coordinates, ignoring the recorded shot type."""
    return expr(f"""
        CASE WHEN loc_y >= {HALF_COURT_Y} THEN 'backcourt'
             WHEN loc_y <= {CORNER_THREE_END_Y} AND abs(double(loc_x)) > {CORNER_THREE_X} THEN 'corner_three'
             WHEN {_DISTANCE} > {ARC_RADIUS} THEN 'arc_three'
             WHEN {_DISTANCE} <= {RIM_RADIUS} THEN 'rim'
             WHEN abs(double(loc_x)) <= {PAINT_HALF_WIDTH} AND loc_y <= {PAINT_END_Y} THEN 'paint'
             ELSE 'mid_range' END""")
