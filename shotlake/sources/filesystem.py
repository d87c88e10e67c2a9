"""File system helpers for listing folders, handling marker files, and inspecting file headers and footers."""

import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from shotlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

FILES_PER_TASK = 256


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path. Only the S3 scheme differs between the two."""
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", uri), safe="%/:@="))


def reachable_by_arrow(uri: str) -> bool:
    """Return whether PyArrow supports this URI's file system. If not, only Spark's readers can open it."""
    try:
        resolve_arrow_path(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, on the driver or an executor."""
    fs, path = resolve_arrow_path(uri)
    return fs.open_input_file(path)


def inspect_files(
    spark: SparkSession, uris: Sequence[str], inspect_fn: Callable[[pa.NativeFile], str]
) -> dict[str, str]:
    """Apply ``inspect_fn`` to each file and return the results keyed by URI.

    ``inspect_fn`` should read only a small part of the file and return a short string. Files are opened on the
    executors, or on the driver if they would fit in a single task.
    """

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for uri in batch["uri"].to_pylist():
                with open_file(uri) as file:
                    results.append(inspect_fn(file))
            yield batch.append_column("finding", pa.array(results, pa.string()))

    uri_table = pa.table({"uri": pa.array(uris, pa.string())})
    if len(uris) <= FILES_PER_TASK:
        result_batches = inspect_batches(uri_table.to_batches())
    else:
        partitioned_df = spark.createDataFrame(uri_table).repartition(
            1 + len(uris) // FILES_PER_TASK
        )
        result_batches = (
            partitioned_df.mapInArrow(inspect_batches, "uri string, finding string")
            .toArrow()
            .to_batches()
        )
    return {
        row["uri"]: row["finding"]
        for batch in result_batches
        for row in batch.to_pylist()
    }


class Folder:
    """A folder on any Hadoop-compatible file system available to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the names of the folder's immediate children."""
        entries = (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )
        if not entries:
            return []
        # Fetching each entry takes several Py4J calls, so fetch them all as one string: "{path,path}".
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[
            1:-1
        ]
        return f",{joined_paths}".split(f",{paths[0].getParent()}/")[1:]

    def holds_more_than(self, limit: int) -> bool:
        """Return whether the recursive count of files and subfolders exceeds ``limit``, stopping once it does."""
        pending_folders = [self._root] if self._files.isDirectory(self._root) else []
        while pending_folders and limit >= 0:
            entries = self._files.listStatusIterator(pending_folders.pop())
            while limit >= 0 and entries.hasNext():
                limit -= 1
                if (entry := entries.next()).isDirectory():
                    pending_folders.append(entry.getPath())
        return limit < 0

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file, creating parent folders as needed. Fails if the file already exists."""
        stream = self._files.create(self._hadoop_path(self._root, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
