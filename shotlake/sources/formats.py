"""Write tables as Parquet or CSV, and read them back with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shotlake.sources.inputs import SchemaError

# RFC 4180 with a header. Spark's defaults would trim values and escape quotes with a backslash.
_CSV_DIALECT = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    # Size each Bloom filter for the actual cardinality of its row group.
    "parquet": {"parquet.bloom.filter.adaptive.enabled": True},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable on read, so keep them small.
        "maxRecordsPerFile": 2_000_000,
    },
}
_READ_OPTIONS = {
    # Allow a single scan to cover multiple partitioned folders.
    "parquet": {"ignoreInvalidPartitionPaths": True},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Use a sentinel that never occurs in the data, so only unquoted empty fields are null and "" stays empty.
        "nullValue": "\uffff",
    },
}


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    bloom_filter_cols: Sequence[str] = (),
) -> None:
    """Append a DataFrame to a folder, creating it if needed, and write a ``_SUCCESS`` marker.

    Point lookups on a Parquet column in ``bloom_filter_cols`` can skip non-matching row groups regardless of sort
    order. A row group's Bloom filter is omitted if its dictionary already contains all of the column's values.
    """
    bloom_options = {
        f"parquet.bloom.filter.enabled#{name}": True for name in bloom_filter_cols
    }
    writer = df.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format], **bloom_options
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).mode("append").save(path)


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files or folders with an explicit schema.

    CSV columns are resolved by position, so a header that differs from ``schema`` is rejected. The first file
    is validated eagerly, and the rest at scan time.
    """
    if (
        file_format == "csv"
        and (header := read_csv_header(spark, path)) != schema.names
    ):
        raise SchemaError(f"{path} has the header {header}, not {schema.names}.")
    quoted_names = [f"`{name.replace('`', '``')}`" for name in schema.names]
    return spark.read.load(
        path, file_format, schema, **_READ_OPTIONS[file_format]
    ).select(*quoted_names)


def read_csv_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Return the column names of the first CSV file at ``path``, reading only its header line."""
    return spark.read.csv(path, **_CSV_DIALECT).columns
