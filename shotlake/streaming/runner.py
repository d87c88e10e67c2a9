"""Configure, start and await streaming queries. Reruns resume from checkpoints in the job's store."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shotlake.sources.filesystem import Folder
from shotlake.sources.inputs import stream_input, validate_input
from shotlake.sources.store import Store
from shotlake.sources.tables import KeyedTable

_RANGE_BINS = 4096
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 128


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default, the query processes all available files and stops. If ``every`` is set, e.g. to
    ``"1 minute"``, it polls for new files at that interval until it is stopped.
    """

    every: str | None = None
    files_per_batch: int = 1000


class StreamJob:
    """A group of streaming queries that share an input directory, a store and a trigger configuration."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        trigger_config: TriggerConfig,
    ):
        self.spark = spark
        self.store = Store(spark, out_dir)
        self._data_dir = data_dir
        self._pace = trigger_config
        self._writers: dict[str, DataStreamWriter] = {}
        self._empty_starts: dict[str, Callable[[], None]] = {}
        self._appends_to_folders = False

    def read(self, table_name: str) -> DataFrame:
        """Validate an input table's existing files, then read it as a stream with its declared schema."""
        validate_input(self.spark, self._data_dir, table_name)
        return stream_input(
            self.spark, self._data_dir, table_name, self._pace.files_per_batch
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to the Parquet directory ``name``. Spark's file sink commits each batch exactly once."""
        writer = df.writeStream.format("parquet").option("path", self.store.path(name))
        self._writers[name] = writer.partitionBy(*partition_by)
        self._appends_to_folders |= bool(partition_by)

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart.

        Batch IDs start at 1. If the query has never found an input file, the handler receives an
        empty batch 0 so that the job's tables are still created.
        """
        writer = df.writeStream.outputMode("update")
        self._writers[name] = writer.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, batch_id + 1)
        )
        self._empty_starts[name] = lambda: handler(
            self.spark.createDataFrame([], df.schema), 0
        )

    def upsert(
        self,
        name: str,
        aggregated_df: DataFrame,
        key_cols: Sequence[str],
        then: Callable[[KeyedTable], None] | None = None,
    ) -> KeyedTable:
        """Upsert a streaming aggregate into the table ``name``, calling ``then`` after each batch."""
        table = self.store.keyed_table(name, key_cols)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Force evaluation of a replayed batch: Spark commits aggregation state only when it is computed.
                batch_df.write.format("noop").mode("append").save()
            table.upsert(batch_df, batch_id)
            if then:
                then(table)

        self.for_each_batch(name, aggregated_df, upsert_batch)
        return table

    def run(self) -> None:
        """Run all queries until they terminate. If one fails, stop the others and raise its error."""
        with (
            _concurrent_output_writers(self.spark)
            if self._appends_to_folders
            else nullcontext()
        ):
            self._run_streams()
        for name, process_empty_batch in self._empty_starts.items():
            if not Folder(self.spark, f"{self._progress(name)}/offsets").names():
                process_empty_batch()

    def _run_streams(self) -> None:
        trigger = (
            {"processingTime": self._pace.every}
            if self._pace.every
            else {"availableNow": True}
        )
        queries: list[StreamingQuery] = []
        try:
            for name, writer in self._writers.items():
                queries.append(
                    writer.option("checkpointLocation", self._progress(name))
                    .trigger(**trigger)
                    .start()
                )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _progress(self, name: str) -> str:
        return self.store.path(f"_progress/{name}")


def build_range_filter(
    batch_df: DataFrame, col_name: str, max_ranges: int = 16
) -> Column:
    """Build a range predicate for data skipping that covers the batch's values in the integer column ``col_name``.

    Ranges are split at the widest gaps in a small histogram, so one old outlier does not widen the other ranges.
    """
    values_df = batch_df.select(col_name).dropna()
    min_value, max_value = values_df.agg(F.min(col_name), F.max(col_name)).first()
    if min_value is None:
        return lit(False)
    bin_index = floor(
        (col(col_name).cast("double") - min_value)
        * (_RANGE_BINS / (max_value - min_value + 1))
    ).alias("bin")
    bins = sorted(
        values_df.groupBy(bin_index)
        .agg(F.min(col_name).alias("low"), F.max(col_name).alias("high"))
        .collect()
    )
    split_indices = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].high - bins[i].low
    )[: max_ranges - 1]
    bin_ranges = pairwise([0, *sorted(split_indices), len(bins)])
    return reduce(
        or_,
        (
            col(col_name).between(bins[start].low, bins[end - 1].high)
            for start, end in bin_ranges
        ),
    )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so tasks avoid buffering and sorting rows by output partition."""
    original_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, int(original_value) or _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_value)
