"""Distributed file listing and reading on the executors.

Spark's readers collect every file's name, size and location on the driver before reading any data. With many small
files that index can be as large as the data itself, so this module keeps the listing in a DataFrame.
"""

import fnmatch
import glob
import math
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, timestamp_millis, zeroifnull

from shotlake.functions.common import create_literal_df, union_by_name
from shotlake.session import checkpoint, register_pickle_by_value
from shotlake.sources.filesystem import (
    FILES_PER_TASK,
    Folder,
    resolve_arrow_path,
    open_file,
    reachable_by_arrow,
)

register_pickle_by_value(__name__)

FEW_ENTRIES = 256

_MAX_TASK_FILES = 4096
_MAX_TASK_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_ENTRY_FIELDS = "url string, path string, size long, changed_ms long"
_ENTRIES = pa.schema(
    {
        "url": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "changed_ms": pa.int64(),
    }
)

# File names that Spark's readers skip, and characters that they percent-encode in file URLs.
_HIDDEN = re.compile(r"(?!_(common_)?metadata)(_[^=]*|\..*|.*\._COPYING_)", re.DOTALL)
_ESCAPED = re.compile(r'[\x00-\x20\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')


def has_many_files(spark: SparkSession, folder: str) -> bool:
    """Return whether to use :func:`list_files`: the folder exceeds ``FEW_ENTRIES`` and PyArrow can access it."""
    root = Folder(spark, str(folder))
    return reachable_by_arrow(root.uri()) and root.holds_more_than(FEW_ENTRIES)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``url``, unescaped ``path``, ``size`` and ``changed_at`` of files matching ``pattern``.

    The traversal is breadth-first. Each level's folders are distributed across tasks, and only the subfolder count
    is returned to the driver. No files are opened.
    """
    root = unquote(Folder(spark, str(folder)).uri()).replace(":///", ":/", 1)
    folders_df = create_literal_df(spark, [{"path": root}], "path string")
    num_folders = 1
    level_dfs = []
    list_entries = partial(
        _list_folder_entries,
        re.compile("|".join(map(fnmatch.translate, _to_fnmatch_patterns(pattern)))),
    )
    while num_folders:
        num_tasks = estimate_read_tasks(spark, num_folders)
        partitioned_df = (
            folders_df.repartition(num_tasks)
            if num_tasks > 1
            else folders_df.coalesce(1)
        )
        level_dfs.append(
            checkpoint(partitioned_df.mapInArrow(list_entries, _ENTRY_FIELDS))
        )
        folders_df = level_dfs[-1].filter("size IS NULL").select("path")
        num_folders = folders_df.count()
    files_df = union_by_name(level_dfs).filter("size IS NOT NULL")
    return files_df.select(
        "url", "path", "size", timestamp_millis("changed_ms").alias("changed_at")
    )


def with_contents(files: DataFrame) -> DataFrame:
    """Add a ``payload`` column with the full contents of each listed file."""
    num_files, total_bytes = files.agg(count("*"), zeroifnull(F.sum("size"))).first()
    partitioned_df = files.repartition(
        estimate_read_tasks(files.sparkSession, num_files, total_bytes)
    )
    return partitioned_df.mapInArrow(
        _read_file_contents, f"{files.schema.toDDL()}, payload binary"
    )


def estimate_read_tasks(spark: SparkSession, files: int, size: int = 0) -> int:
    """Estimate the task count from the file count and total bytes. Small inputs do not need a task on every core."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        1 + files // FILES_PER_TASK + size // _BATCH_BYTES,
    )
    return max(
        parallelism,
        math.ceil(files / _MAX_TASK_FILES),
        math.ceil(size / _MAX_TASK_BYTES),
    )


def _to_fnmatch_patterns(pattern: str) -> list[str]:
    """Convert a Spark glob to ``fnmatch`` patterns, which support neither brace expansion nor backslash escapes."""
    if brace_group := re.search(r"(?<!\\)\{([^{}]*)\}", pattern):
        prefix = pattern[: brace_group.start()]
        suffix = pattern[brace_group.end() :]
        return [
            expanded
            for choice in brace_group[1].split(",")
            for expanded in _to_fnmatch_patterns(prefix + choice + suffix)
        ]
    return [
        re.sub(
            r"\\(.)|\[\^",
            lambda match: glob.escape(match[1]) if match[1] else "[!",
            pattern,
        )
    ]


def _path_to_url(path: str) -> str:
    return _ESCAPED.sub(lambda match: quote(match[0]), path)


def _list_folder_entries(
    wanted: re.Pattern, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's matching files and subfolders, non-recursively. Subfolder rows have only ``path`` set."""
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        (fs, arrow_path), rows = resolve_arrow_path(_path_to_url(folder)), []
        for entry in fs.get_file_info(FileSelector(arrow_path)):
            if _HIDDEN.fullmatch(entry.base_name):
                continue
            path = f"{folder}/{entry.base_name}"
            if entry.type == FileType.Directory:
                rows.append({"path": path})
            elif entry.is_file and wanted.match(entry.base_name):
                rows.append(
                    dict(
                        zip(
                            _ENTRIES.names,
                            [
                                _path_to_url(path),
                                path,
                                entry.size,
                                entry.mtime_ns // 10**6,
                            ],
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(rows, _ENTRIES)


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, buffered_bytes = [], 0
        for end, url in enumerate(batch["url"].to_pylist(), 1):
            with open_file(url) as file:
                payloads.append(file.read())
            buffered_bytes += len(payloads[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(payloads) : end].append_column(
                    "payload", pa.array(payloads, pa.binary())
                )
                payloads, buffered_bytes = [], 0
