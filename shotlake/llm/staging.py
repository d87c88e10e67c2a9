"""Stage intermediate tables in the cluster's shared storage, so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from shotlake.session import choose_join_strategy, get_checkpoint_dir
from shotlake.sources.filesystem import escape_glob_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_FILE = 10_000

# Rows can be megabytes in size, so the writer must check its buffer size early and often.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 2,
}


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back. Unlike a checkpoint, it is compressed and prunable."""
    spark = df.sparkSession
    path = path or new_staging_path(spark)
    with _enable_shuffle_cleanup(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob_path(path))


def with_join_hint(staged: DataFrame) -> DataFrame:
    """Measure a staged DataFrame and hint a broadcast join if it is small, or a shuffle join otherwise."""
    json_columns = {
        name: to_json(name)
        for name, dtype in staged.dtypes
        if dtype.startswith(("array", "struct"))
    }
    return staged.hint(choose_join_strategy(staged.withColumns(json_columns)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Scratch:
    """Context manager that stages intermediate tables in a temporary directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_staging_path(spark)

    def stage(self, df: DataFrame, estimated_rows: int | None = None) -> DataFrame:
        """Materialize ``df`` until the ``with`` block exits.

        For a narrow table, pass ``estimated_rows`` to coalesce the output and avoid small files.
        """
        if estimated_rows is not None:
            df = df.coalesce(1 + estimated_rows // _NARROW_ROWS_PER_FILE)
        return stage(df, f"{self._folder}/{uuid.uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query finishes, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
