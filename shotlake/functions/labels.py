"""Chart labels and captions. A label is null if any of its numeric inputs is null."""

from dataclasses import dataclass
from decimal import Decimal
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    isnotnull,
    lit,
    nvl2,
    when,
)

# Templates for the tooltips and the regression line caption.
TREND_SHOT_LABEL = "Year: {season}\n3PT Shooting Percentage: {pct}"
TREND_CONTEST_LABEL = "Year: {season}\nContested 3PT Shooting Percentage: {pct}"
NAMED_POINT_LABEL = "{kind}: {name}\nSeason: {season}\n3PT Shooting Efficiency: {shot_pct}\nContest Percentage: {contest_pct}"
UNNAMED_POINT_LABEL = (
    "Season: {season}\nShot Efficiency: {shot_pct}\nContest Percentage: {contest_pct}"
)
CELL_LABEL = "Shooting Percentage: {pct}\nAttempts: {attempts}"
FIT_CAPTION = "Slope: {slope}, R-squared: {r_squared}"


@dataclass(frozen=True)
class ImageUrlTemplates:
    """URL templates for selection images; ``{id}`` is a placeholder for the team or player id."""

    team: str = "https://img.example/logos/{id}.svg"
    player: str = "https://img.example/headshots/{id}.png"
    default: str = "https://img.example/default.jpg"


def format_template(template: str, **values: Column | str) -> Column:
    """Fill a template's ``{name}`` placeholders from the given columns or column names."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts += [lit(text)] if name is None else [lit(text), values[name]]
    return concat(*parts)


def format_percent(numerator: str, denominator: str, digits: int = 2) -> Column:
    """Format the ratio of two count columns as a percentage rounded half up, or null if ``denominator`` is 0.

    Uses integer division because the nearest double to a tie such as 1.005% may fall on
    either side of it.
    """
    dividend, divisor = (
        f"abs(CAST({count} AS DECIMAL(20, 0)))"
        for count in (numerator, f"nullif({denominator}, 0)")
    )
    scaled_pct = (
        f"(2 * 100 * {10**digits} * {dividend} + {divisor}) div (2 * {divisor})"
    )
    sign = f"if(({numerator} < 0) = ({denominator} < 0), 1, -1)"
    return expr(f"concat({sign} * ({scaled_pct}) * {Decimal(10) ** -digits}BD, '%')")


def point_label() -> Column:
    """Build the tooltip for a reconciled row. Requires ``named_as`` and ``full_name``."""
    values = {
        "season": "season",
        "shot_pct": format_percent("made_3pt", "attempted_3pt"),
        "contest_pct": format_percent("contested_3pt", "attempted_3pt"),
    }
    kind = when(col("named_as") == "player", "Player").otherwise("Team")
    named_label = format_template(
        NAMED_POINT_LABEL, kind=kind, name=coalesce("full_name", lit("")), **values
    )
    return nvl2("named_as", named_label, format_template(UNNAMED_POINT_LABEL, **values))


def trend_labels() -> dict[str, Column]:
    """Build a season's tooltips for both trend lines, for use with ``withColumns``."""
    return {
        "shot_label": format_template(
            TREND_SHOT_LABEL,
            season="season",
            pct=format_percent("made_3pt", "attempted_3pt"),
        ),
        "contest_label": format_template(
            TREND_CONTEST_LABEL,
            season="season",
            pct=format_percent("contested_3pt", "attempted_3pt"),
        ),
    }


def cell_label() -> Column:
    """Build the tooltip for a court map cell."""
    return format_template(
        CELL_LABEL, pct=format_percent("made", "attempts"), attempts="attempts"
    )


def fit_caption(slope: str, r_squared: str) -> Column:
    """Build a regression line caption, such as ``Slope: -0.07, R-squared: 0.84``."""
    return format_template(
        FIT_CAPTION,
        slope=_format_two_decimals(slope),
        r_squared=_format_two_decimals(r_squared),
    )


def image_url(templates: ImageUrlTemplates = ImageUrlTemplates()) -> Column:
    """Return a selection's image URL: a team logo, a player headshot or the default image."""
    return (
        when(col("kind") == "team", format_template(templates.team, id="selected_id"))
        .when(
            col("kind") == "player", format_template(templates.player, id="selected_id")
        )
        .otherwise(templates.default)
    )


def _format_two_decimals(column: str) -> Column:
    return when(isnotnull(column), format_string("%.2f", column))
