"""General-purpose column expressions and DataFrame helpers."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Fitted values within this tolerance of zero are treated as floating-point noise.
EPSILON = 1e-9


def sums(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows in a group that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down into scans and joins."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def snap_to_zero(sql_expr: str) -> Column:
    """Evaluate ``sql_expr``, replacing values within ``EPSILON`` of zero with 0."""
    return expr(f"if(abs({sql_expr}) <= {EPSILON}, 0D, {sql_expr})")


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a null-aware 64-bit hash of the columns, for comparing a few versions of the same record.

    The hash is much cheaper to shuffle than the columns, and two versions collide with probability 1 in 2**64.
    """
    return xxhash64(*columns, *(col(name).isNull() for name in columns))


def record_id() -> Column:
    """Hash the source file name and row index into an id that distinguishes duplicates and is stable on retry."""
    return xxhash64("_metadata.file_name", "_metadata.row_index")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in the open interval (0, 1), so a retried task gets the same value."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def literal_struct_array(rows: Iterable[Mapping], schema: str) -> Column:
    """Build a constant array of structs to explode for each row. ``schema`` is a DDL column list."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(rows, schema))
    )


def with_parameters(df: DataFrame, **values: float) -> DataFrame:
    """Add constant columns whose values change between iterations.

    Plain literals are inlined into the generated code, which would force a recompile on every iteration.
    """
    return df.select(
        "*",
        inline(
            literal_struct_array(
                [values], ", ".join(f"{name} double" for name in values)
            )
        ),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
