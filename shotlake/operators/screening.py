"""Row validation and quarantine.

A validated table holds both accepted and quarantined rows, distinguished by ``verdict``. Partitioning
by that column writes both sets in a single pass over the input, so they are always in sync.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

VERDICT_COLUMN = "verdict"
ACCEPTED, QUARANTINED = "accepted", "quarantined"

# Partition columns for validated tables, so reads can be pruned to one season of accepted rows.
VERDICT_SEASON_KEY = (VERDICT_COLUMN, "season")


def validate_rows(df: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason`` and ``verdict``. A row is accepted if its rejection reason is null."""
    verdict = when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    return df.withColumn("reason", reason).withColumn(VERDICT_COLUMN, verdict)


def is_accepted() -> Column:
    """Check whether a row passed validation."""
    return col(VERDICT_COLUMN) == ACCEPTED


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(is_accepted()).drop(VERDICT_COLUMN, "reason")


def quarantined(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection ``reason``."""
    return validated.filter(col(VERDICT_COLUMN) == QUARANTINED).drop(VERDICT_COLUMN)
