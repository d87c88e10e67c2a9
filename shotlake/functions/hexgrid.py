"""Hexagonal binning for the court map.

Cell ``(hex_i, hex_j)`` is at column ``hex_i`` of row ``hex_j``; odd rows are offset right by half a
cell. Each shot is assigned to the cell with the nearest centre, measured in grid units rather than
pixels, which matches how charting libraries draw hexbins. The grid is unbounded.

``radius`` is either a value in pixels or the name of a column containing one.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shotlake.functions.court import X_ON_MAP, Y_ON_MAP

CELL = ("hex_i", "hex_j")
DEFAULT_RADIUS = 4

# Distances between the centres of neighbouring columns and rows, per unit of radius.
COLUMN_PITCH = math.sqrt(3)
ROW_PITCH = 1.5

_ROW_PARITY = "(hex_j & 1)"


def hex_cell(radius: float | str = DEFAULT_RADIUS) -> dict[str, Column]:
    """Return a shot's ``hex_i`` and ``hex_j`` for ``withColumns``. Ties resolve to the larger ``hex_i``."""
    column = f"{X_ON_MAP} / ({radius} * {COLUMN_PITCH}D)"
    row = f"{Y_ON_MAP} / ({radius} * {ROW_PITCH}D)"
    even_i = f"floor({column} + 0.5)"
    even_j = f"floor({row} / 2 + 0.5) * 2"
    odd_i = f"floor({column})"
    odd_j = f"floor({row} / 2) * 2 + 1"
    # At offset (a, b) from the nearest even-row centre, the nearest odd-row centre is at offset
    # (1/2 - a, 1 - b). Comparing the two squared distances simplifies to this linear inequality.
    in_odd_row = f"abs({column} - {even_i}) + 2 * abs({row} - {even_j}) > 1.25"
    return {
        "hex_i": expr(f"int(if({in_odd_row}, {odd_i}, {even_i}))"),
        "hex_j": expr(f"int(if({in_odd_row}, {odd_j}, {even_j}))"),
    }


def hex_centre(radius: float | str = DEFAULT_RADIUS) -> dict[str, Column]:
    """Return a cell's ``centre_x`` and ``centre_y`` map coordinates for ``withColumns``."""
    return {
        "centre_x": expr(f"(hex_i + {_ROW_PARITY} / 2) * ({radius} * {COLUMN_PITCH}D)"),
        "centre_y": expr(f"hex_j * ({radius} * {ROW_PITCH}D)"),
    }


def neighbouring_cells(include_own: bool = False) -> Column:
    """Return the six adjacent cells as an array of ``(hex_i, hex_j)``. ``include_own`` prepends the cell itself."""
    offsets = [(0, 0)] if include_own else []
    offsets += [(-1, 0), (1, 0), *product([f"{_ROW_PARITY} - 1", _ROW_PARITY], [-1, 1])]
    cells = (
        f"struct(hex_i + {delta_i} AS hex_i, hex_j + {delta_j} AS hex_j)"
        for delta_i, delta_j in offsets
    )
    return expr(f"array({', '.join(cells)})")
