"""Access to a job's output folder."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shotlake.session import get_checkpoint_dir
from shotlake.sources.buckets import BucketedTable
from shotlake.sources.tables import AppendTable, KeyedTable, Table

log = logging.getLogger(__name__)


class Store:
    """Provides access by name to the tables and reports in an output folder.

    If no folder is given, a new one under the cluster's shared checkpoint directory is used, so the run starts
    from scratch. Pass the same folder again to reuse its tables or resume a run.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(
            folder or f"{get_checkpoint_dir(spark)}/shotlake-{uuid.uuid4().hex}"
        )
        log.info("Tables are kept in %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.folder}/{name}"

    def table(self, name: str, **options) -> Table:
        """Return a table that is fully overwritten on each write."""
        return Table(self.spark, self.path(name), **options)

    def report(self, name: str) -> Table:
        """Return a table under ``reports/`` for reporting a job's findings to its operators."""
        return self.table(f"reports/{name}")

    def append_table(self, name: str, **options) -> AppendTable:
        """Return a table that is appended to in batches."""
        return AppendTable(self.spark, self.path(name), **options)

    def keyed_table(self, name: str, key: Sequence[str], **options) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), key, **options)

    def bucketed_table(self, name: str, key: Sequence[str], **options) -> BucketedTable:
        """Return a bucketed table for large datasets, where each upsert reads only the buckets for its keys."""
        return BucketedTable(self.spark, self.path(name), key, **options)
