"""Versioned tables with atomic, crash-safe writes.

Every write goes to a new numbered directory under the table path and is committed only once Spark
writes ``_SUCCESS`` to it. Nothing is overwritten or deleted, so a failed write leaves the table
unchanged and concurrent readers are unaffected. Each table supports a single writer at a time.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from shotlake.session import checkpoint
from shotlake.sources.filesystem import Folder, escape_glob_path
from shotlake.sources.formats import read_table, write_table

SUCCESS_MARKER = "_SUCCESS"
SCHEMA_FILE = "_schema.json"
ORIGIN_FILE = "_origin.txt"
COMPACT_AFTER = 16

FULL, PART = "full", "part"
_WRITE_NAME = re.compile(rf"([0-9]+)-([0-9]+)-({FULL}|{PART})")
BATCH = "stored_in_batch"


class _WriteAttempt(NamedTuple):
    """An attempt to write a full snapshot (``full``) or an incremental batch (``part``)."""

    number: int
    attempt: int
    extent: str

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.attempt}-{self.extent}"


class _VersionedTable:
    """Base class that manages the directory layout shared by all table types."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        bloom_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._bloom_by = bloom_by
        self._format = file_format

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self.last_number() is not None

    def numbers(self) -> list[int]:
        """Return all committed version or batch numbers in ascending order."""
        return [write.number for write in self._started() if self._is_finished(write)]

    def last_number(self) -> int | None:
        """Return the latest committed version or batch number, if any."""
        return next(
            (
                write.number
                for write in reversed(self._started())
                if self._is_finished(write)
            ),
            None,
        )

    def next_number(self) -> int:
        """Return the version or batch number after the latest commit, or 0 for a new table."""
        latest = self.last_number()
        return 0 if latest is None else latest + 1

    def current_folders(self) -> list[str]:
        """Return the table's active directories. All others can be deleted once no reader needs them."""
        return [f"{self.path}/{write.name}" for write in self._current()]

    def _started(self) -> list[_WriteAttempt]:
        matches = filter(None, map(_WRITE_NAME.fullmatch, self._folder.names()))
        return sorted(
            _WriteAttempt(int(match[1]), int(match[2]), match[3]) for match in matches
        )

    def _is_finished(self, write: _WriteAttempt) -> bool:
        return self._folder.has(f"{write.name}/{SUCCESS_MARKER}")

    def _finished(self, number: int) -> _WriteAttempt | None:
        return next(
            (w for w in self._started() if w.number == number and self._is_finished(w)),
            None,
        )

    def _newest(self) -> _WriteAttempt:
        if (
            write := next(filter(self._is_finished, reversed(self._started())), None)
        ) is None:
            raise FileNotFoundError(f"No write to {self.path} has finished.")
        return write

    def _note(self, name: str) -> str | None:
        """Read a metadata file from the latest committed write, or return None if it is missing."""
        metadata_path = f"{self._newest().name}/{name}" if self.exists() else None
        return (
            self._folder.read_text(metadata_path)
            if metadata_path and self._folder.has(metadata_path)
            else None
        )

    def _current(self) -> list[_WriteAttempt]:
        """Return the committed writes in order, starting from the latest full snapshot if there is one."""
        writes = []
        for write in filter(self._is_finished, reversed(self._started())):
            writes.append(write)
            if write.extent == FULL:
                break
        if not writes:
            raise FileNotFoundError(f"No write to {self.path} has finished.")
        return writes[::-1]

    def _store(
        self,
        df: DataFrame,
        number: int,
        write_type: str,
        metadata: Mapping[str, str] | None = None,
    ) -> None:
        previous_attempts = [
            write.attempt for write in self._started() if write.number == number
        ]
        write = _WriteAttempt(
            number, max(previous_attempts, default=-1) + 1, write_type
        )
        # Save the schema to preserve CSV column types and keep empty partitioned tables readable.
        self._folder.create_text(f"{write.name}/{SCHEMA_FILE}", df.schema.json())
        for filename, content in (metadata or {}).items():
            self._folder.create_text(f"{write.name}/{filename}", content)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        write_table(
            df,
            f"{self.path}/{write.name}",
            self._format,
            self._partition_by,
            self._bloom_by,
        )

    def _schema(self, write: _WriteAttempt) -> StructType:
        return StructType.fromJson(
            json.loads(self._folder.read_text(f"{write.name}/{SCHEMA_FILE}"))
        )

    def _scan(self, writes: Sequence[_WriteAttempt]) -> DataFrame:
        paths = [f"{escape_glob_path(self.path)}/{write.name}" for write in writes]
        return read_table(self.spark, paths, self._schema(writes[-1]), self._format)


class Table(_VersionedTable):
    """A table in which every write creates a new full snapshot."""

    def is_complete(self) -> bool:
        """Return whether the latest write attempt was committed."""
        attempts = self._started()
        return bool(attempts) and self._is_finished(attempts[-1])

    def write(
        self, df: DataFrame, version: int | None = None, origin: str | None = None
    ) -> None:
        """Write ``df`` as the next version, or as an explicit ``version`` to align with another table."""
        next_version = self.next_number()
        if version is not None and version < next_version:
            raise ValueError(f"{self.path} is already at version {next_version - 1}.")
        self._store(
            df,
            next_version if version is None else version,
            FULL,
            {} if origin is None else {ORIGIN_FILE: origin},
        )

    def origin(self) -> str | None:
        """Return the fingerprint of inputs and settings recorded with the latest version, if any."""
        return self._note(ORIGIN_FILE)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest committed one."""
        if version is None:
            return self._scan(self._current())
        if (write := self._finished(version)) is None:
            raise FileNotFoundError(f"{self.path} has no version {version}.")
        return self._scan([write])

    def follow(self, origin: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, rebuilding it first if ``origin``, a fingerprint of its inputs and settings, has changed."""
        if self.origin() != origin:
            self.write(build_fn(), origin=origin)
        return self.read()

    def ensure(self, build_fn: Callable[[], DataFrame], refresh: bool = False) -> bool:
        """Build the table if it is missing or incomplete, or if ``refresh`` is set. Return whether it was built."""
        needs_build = refresh or not self.is_complete()
        if needs_build:
            self.write(build_fn())
        return needs_build

    def materialize(
        self, build_fn: Callable[[], DataFrame], refresh: bool = False
    ) -> DataFrame:
        """Read the table, building it first if needed."""
        self.ensure(build_fn, refresh)
        return self.read()


class _BatchedTable(_VersionedTable):
    """Base class for tables that commit each batch ID at most once."""

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return self._finished(batch) is not None


class AppendTable(_BatchedTable):
    """An append-only table written in batches."""

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Append a batch idempotently and return its committed rows."""
        if not self.has_batch(batch):
            self._store(df, batch, PART)
        return self._scan([self._finished(batch)])

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, defaulting to all committed batches."""
        if batch_ids is None:
            return self._scan(self._current())
        writes = [
            write
            for write in self._started()
            if write.number in batch_ids and self._is_finished(write)
        ]
        if missing := sorted({*batch_ids} - {write.number for write in writes}):
            raise FileNotFoundError(f"{self.path} lacks the batches {missing}.")
        return self._scan(writes) if writes else self.read().limit(0)


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one row per key, updated through batched upserts.

    Each batch writes a delta of changed rows, and reads merge the deltas into the latest snapshot.
    After ``compact_after`` deltas, the next batch compacts the table into a new snapshot. Upserting
    a row that fails the SQL predicate ``keep`` deletes its key. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        keep: str = "true",
        compact_after: int = COMPACT_AFTER,
        **layout,
    ):
        super().__init__(spark, path, **layout)
        self.key = list(key)
        self._keep = keep
        self._compact_after = compact_after

    def upsert(self, changes_df: DataFrame, batch: int) -> None:
        """Upsert ``changes_df``, which must have one row per key. No-op if the batch is already committed."""
        if self.has_batch(batch):
            return
        if batch < self.next_number():
            raise ValueError(
                f"{self.path} holds batch {self.last_number()}, so {batch} comes too late."
            )
        self._store_batch(changes_df.withColumn(BATCH, lit(batch).cast("long")), batch)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._rows().filter(self._keep).drop(BATCH)

    def changed_by(self, batch: int) -> DataFrame:
        """Return the rows upserted by a committed batch, excluding deletes."""
        return (
            self._scan([self._finished(batch)])
            .filter(col(BATCH) == batch)
            .filter(self._keep)
            .drop(BATCH)
        )

    def lookup(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the existing rows that match ``df`` on the join keys ``on``, defaulting to the table key."""
        on = list(on or self.key)
        return self.read().join(df.select(*on).distinct(), on, "left_semi")

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the existing rows for its keys, for aggregation before an upsert."""
        return df.unionByName(self.lookup(df)) if self.exists() else df

    def _store_batch(self, changes_df: DataFrame, batch: int) -> None:
        if not self.exists():
            self._store(changes_df.filter(self._keep), batch, FULL)
        elif len(self._current()) > self._compact_after:
            # Checkpoint because the merge reads the changes twice, which a stateful micro-batch does not allow.
            self._store(
                self._overlay(self._rows(), checkpoint(changes_df)).filter(self._keep),
                batch,
                FULL,
            )
        else:
            self._store(changes_df, batch, PART)

    def _rows(self) -> DataFrame:
        snapshot, *deltas = self._current()
        if not deltas:
            return self._scan([snapshot])
        changes_df = self._scan(deltas)
        return self._overlay(
            self._scan([snapshot]),
            self._newest_rows(changes_df) if len(deltas) > 1 else changes_df,
        )

    def _newest_rows(self, changes_df: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in changes_df.columns if name not in self.key)
        )
        return (
            changes_df.groupBy(*self.key)
            .agg(max_by(value_struct, BATCH).alias("newest"))
            .select(*self.key, "newest.*")
        )

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return (
            base_df.join(changes_df, self.key, "left_anti")
            .select(*base_df.columns)
            .unionByName(changes_df)
        )
