"""A hash-bucketed keyed table, where a batch's cost scales with the buckets it touches rather than the table size."""

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from shotlake.session import checkpoint
from shotlake.sources.filesystem import Folder, escape_glob_path
from shotlake.sources.formats import read_table
from shotlake.sources.tables import BATCH, PART, KeyedTable

BUCKET_COLUMN = "key_bucket"
LAYERS_FILE = "_layers.json"


class _LayerManifest(NamedTuple):
    """The number of ``buckets`` and the ``writes`` that make up each populated bucket, oldest first."""

    buckets: int
    writes: dict[int, list[str]]


class BucketedTable(KeyedTable):
    """A :class:`KeyedTable` partitioned into hash buckets on ``bucket_by``, which is some or all of its key columns.

    Lookups list and read only the buckets containing the requested keys. Compaction is also per bucket: a batch
    reads and rewrites only the buckets it touches that have accumulated ``compact_after`` batches on top of their
    base layer.

    The number of ``buckets`` is fixed by the first write and defaults to ``spark.sql.shuffle.partitions``. Set it
    well above the number of distinct ``bucket_by`` values in a typical batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        **options,
    ):
        super().__init__(spark, path, key, partition_by=[BUCKET_COLUMN], **options)
        self._bucket_by = list(bucket_by or key)
        self._first_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        if not {*self._bucket_by} <= {*key}:
            raise ValueError(f"The buckets must follow from the key {self.key}.")

    def lookup(self, keys_df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on the join keys ``on``, by default the table key.

        If the join keys include ``bucket_by``, the buckets of ``keys_df`` are computed eagerly and the rest are pruned.
        """
        on = list(on or self.key)
        manifest = self._layers()
        if not {*self._bucket_by} <= {*on}:
            return super().lookup(keys_df, on)
        stored_df = (
            self._rows_of(manifest, self._buckets_of(keys_df, manifest))
            .filter(self._keep)
            .drop(BATCH)
        )
        return stored_df.join(keys_df.select(*on).distinct(), on, "left_semi")

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a stored batch, excluding deletes."""
        return super().changed_by(batch_id).drop(BUCKET_COLUMN)

    def current_folders(self) -> list[str]:
        """Return the folders of the current table version. Any others can be deleted once no reader needs them."""
        names = {self._newest().name}.union(*self._layers().writes.values())
        return [f"{self.path}/{name}" for name in sorted(names)]

    def _store_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        manifest = self._layers()
        to_compact = {
            bucket
            for bucket, writes in manifest.writes.items()
            if len(writes) > self._compact_after
        }
        if to_compact:
            changes_df = checkpoint(changes_df)
            to_compact &= self._buckets_of(changes_df, manifest)
        bucket = self._bucket(manifest)
        if to_compact:
            # Drop tombstones from compacted buckets, where there are no older rows left to mask.
            changes_df = self._overlay(
                self._rows_of(manifest, to_compact), changes_df
            ).filter(expr(self._keep) | ~bucket.isin(to_compact))
        retained_layers = {
            bucket_id: writes
            for bucket_id, writes in manifest.writes.items()
            if bucket_id not in to_compact
        }
        # Rebalancing produces one file per bucket, unless a bucket is large enough to be split across tasks.
        bucketed_df = changes_df.withColumn(BUCKET_COLUMN, bucket).hint(
            "rebalance", BUCKET_COLUMN
        )
        self._store(
            bucketed_df,
            batch_id,
            PART,
            {
                LAYERS_FILE: json.dumps(
                    [self._bucket_by, manifest.buckets, retained_layers]
                )
            },
        )

    def _layers(self) -> _LayerManifest:
        """Build the full manifest from the latest write's bucket subfolders and the earlier layers it records."""
        if not self.exists():
            return _LayerManifest(self._first_buckets, {})
        latest_write = self._newest().name
        bucket_by, num_buckets, previous_layers = json.loads(
            self._note(LAYERS_FILE) or "[[], 0, {}]"
        )
        if bucket_by != self._bucket_by:
            raise ValueError(
                f"{self.path} is bucketed by {bucket_by}, not by {self._bucket_by}."
            )
        writes = {int(bucket): names for bucket, names in previous_layers.items()}
        for name in Folder(self.spark, f"{self.path}/{latest_write}").names():
            if name.startswith(f"{BUCKET_COLUMN}="):
                writes.setdefault(int(name.partition("=")[2]), []).append(latest_write)
        return _LayerManifest(num_buckets, writes)

    def _bucket(self, manifest: _LayerManifest) -> Column:
        """Return the bucket ID expression. Keys are hashed as strings so numeric type width does not affect it."""
        string_keys = (col(name).cast("string") for name in self._bucket_by)
        return pmod(xxhash64(*string_keys), lit(manifest.buckets)).cast("int")

    def _buckets_of(self, df: DataFrame, manifest: _LayerManifest) -> set[int]:
        return {
            bucket
            for (bucket,) in df.select(self._bucket(manifest)).distinct().collect()
        }

    def _rows(self) -> DataFrame:
        manifest = self._layers()
        return self._rows_of(manifest, manifest.writes)

    def _rows_of(self, manifest: _LayerManifest, buckets: Iterable[int]) -> DataFrame:
        schema, base_paths, delta_paths = self._schema(self._newest()), [], []
        for bucket in buckets:
            paths = [
                f"{escape_glob_path(self.path)}/{name}/{BUCKET_COLUMN}={bucket}"
                for name in manifest.writes.get(bucket, [])
            ]
            base_paths += paths[:1]
            delta_paths += paths[1:]
        base_df, changes_df = (
            read_table(self.spark, paths, schema).drop(BUCKET_COLUMN)
            for paths in (base_paths, delta_paths)
        )
        return (
            self._overlay(base_df, self._newest_rows(changes_df))
            if delta_paths
            else base_df
        )
