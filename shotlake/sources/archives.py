"""Extract and store season archives on the executors.

An archive ``{name}.tar.xz`` holds its data in the member ``{name}.csv``. Spark has no reader for
that format, so extraction runs in Python and Spark parses the CSV afterwards. Each input row provides either
the archive bytes in ``payload`` or a file ``path``. Files are streamed, so they can be of any size.
"""

import hashlib
import io
import lzma
import re
import tarfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from functools import partial
from typing import BinaryIO, TypeVar

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from shotlake.functions.text import CSV_RECORD
from shotlake.session import checkpoint, register_pickle_by_value
from shotlake.sources.filesystem import Folder, resolve_arrow_path, open_file

register_pickle_by_value(__name__)

# Archive processing statuses.
EXTRACTED = "extracted"
STORED = "stored"
NOT_FOUND = "not_found"
CORRUPT = "corrupt"
NO_MEMBER = "no_member"

# Subfolders for extracted members, raw archives and in-progress writes.
CSV_FOLDER = "csv"
ARCHIVE_FOLDER = "archives"
STAGING_FOLDER = "_staging"

ARCHIVE_KEY = ("source_id", "name")
CONTENT = "content_sha256"

CHUNK_BYTES = 1 << 20
BUFFERED_MEMBER_BYTES = 64 << 20
_BATCH_BYTES = 16 << 20

# A URL is a hot key if more than _SOURCES_PER_TASK sources list it. Only the top _MAX_HOT_URLS are salted,
# since no other URL can account for a large share of the sources.
_SOURCES_PER_TASK, _MAX_HOT_URLS = 16, 4096
_FILTER_BITS = 1 << 26

T = TypeVar("T")

_HEADER = re.compile(rf"[\r\n]*+{CSV_RECORD}[\r\n]".encode())
_WHOLE_RECORDS = re.compile(rf"(?:[\r\n]|{CSV_RECORD}[\r\n])*".encode())

_CHUNK_COLUMNS = pa.schema(
    {"problem": pa.string(), "chunk_no": pa.int32(), "body": pa.binary()}
)
_FILE_COLUMNS = pa.schema(
    {
        "status": pa.string(),
        "file_name": pa.string(),
        "file_bytes": pa.int64(),
        "file_sha256": pa.string(),
        "file_stamp": pa.string(),
    }
)
_CONSUMED = ("found", "payload", "path")


class UnreadableArchiveError(Exception):
    """Raised when an archive's CSV member cannot be read. The message is the archive's status."""


class _CachedXzStream(lzma.LZMAFile):
    """An XZ stream that caches its last read, because seeking backward requires decompressing it again."""

    last_read = b""

    def read(self, size: int = -1) -> bytes:
        self.last_read = super().read(size)
        return self.last_read


def with_payloads(selected_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Left join the selected archives to the responses on URL, adding ``found`` and ``payload``.

    Payloads are prefiltered with a Bloom filter and shuffled only once. Hot URLs are salted to avoid skew,
    with one copy of the payload per salt value. Both broadcast tables are bounded in size.
    """
    num_partitions = int(
        selected_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    selected_df = checkpoint(selected_df)
    url_counts_df = selected_df.groupBy("url").count()
    hot_urls_df = (
        url_counts_df.filter(col("count") > _SOURCES_PER_TASK)
        .orderBy(desc("count"), "url")
        .limit(_MAX_HOT_URLS)
    )
    num_salts = least(
        ceil(coalesce("count", lit(1)) / _SOURCES_PER_TASK), lit(num_partitions)
    )
    payloads_df = (
        _bloom_filter_payloads(responses_df, selected_df)
        .join(broadcast(hot_urls_df), "url", "left")
        .select(
            "url",
            explode(sequence(lit(0), num_salts - 1)).alias("lane"),
            lit(True).alias("found"),
            "payload",
        )
    )
    salt = pmod(xxhash64("source_id", "name"), num_salts).alias("lane")
    salted_df = selected_df.join(broadcast(hot_urls_df), "url", "left").select(
        *selected_df.columns, salt
    )
    # Decompression costs far more than the payload size suggests, so Spark must not coalesce these partitions.
    salted_df, payloads_df = (
        df.repartition(num_partitions, "url", "lane") for df in (salted_df, payloads_df)
    )
    return (
        salted_df.hint("shuffle_hash")
        .join(payloads_df, ["url", "lane"], "left")
        .drop("lane")
    )


def content_hash() -> Column:
    """Return the SHA-256 of ``payload``: an empty string for a null payload, or null if the URL was not ``found``."""
    return coalesce(sha2("payload", 256), when(col("found"), ""))


def with_content_hashes(selected_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Add each selected archive's :func:`content_hash`, hashing before the join to avoid shuffling payloads."""
    selected_df = checkpoint(selected_df)
    found_df = _bloom_filter_payloads(responses_df, selected_df).withColumn(
        "found", lit(True)
    )
    hashed_df = selected_df.join(
        found_df.select("url", content_hash().alias(CONTENT)), "url", "left"
    )
    return hashed_df.select(*selected_df.columns, CONTENT)


def filter_unchanged_archives(
    previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Return the rows of ``previous_df`` that match ``current_df`` on archive key and content hash (null-safe)."""
    current_keys_df = current_df.select(
        struct(*ARCHIVE_KEY, CONTENT).alias("listed_as")
    )
    return previous_df.join(
        current_keys_df, struct(*ARCHIVE_KEY, CONTENT) == col("listed_as"), "left_semi"
    )


def csv_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Replace each ``payload`` or ``path`` with the archive's CSV, split into rows of about ``chunk_bytes``.

    Each chunk's ``body`` contains the header and complete records, so a member of any size is parsed in
    bounded memory. An unreadable archive produces one row with a ``problem`` and a null body.
    """
    schema = f"{_passthrough_schema(files)}, problem string, chunk_no int, body binary"
    chunks_df = files.mapInArrow(
        partial(_chunk_batches, chunk_bytes=chunk_bytes), schema
    )
    return chunks_df.withColumn("body", col("body").cast("string"))


def store_files(archives: DataFrame, folder: str, unpack: bool) -> DataFrame:
    """Write each archive's CSV member, or the archive itself, to its source's subfolder under ``folder``.

    Files are written lazily, when the result is evaluated. The result contains each archive's ``status``,
    ``file_name``, ``file_bytes``, ``file_sha256`` and ``file_stamp`` (size and modification time). Files are staged
    and moved into place only once complete, so task retries and reruns are idempotent.
    """
    uri = Folder(archives.sparkSession, folder).uri()
    result_ddl = "status string, file_name string, file_bytes bigint, file_sha256 string, file_stamp string"
    return archives.mapInArrow(
        partial(_store_batches, uri=uri, unpack=unpack),
        f"{_passthrough_schema(archives)}, {result_ddl}",
    )


def filter_intact_files(results_df: DataFrame, folder: str) -> DataFrame:
    """Drop :func:`store_files` results whose file has since been deleted or modified. Rows without a file are kept."""
    return results_df.mapInArrow(
        partial(_filter_intact_batches, Folder(results_df.sparkSession, folder).uri()),
        results_df.schema,
    )


def read_member(
    archive: dict, callback: Callable[[tarfile.TarFile, tarfile.TarInfo], T]
) -> T:
    """Pass the member ``{name}.csv`` to ``callback`` and validate the entire ``payload`` or open ``file`` in one pass.

    The callback's result is valid only if no :class:`UnreadableArchiveError` is raised. If several members share
    the name, the result for the last one is returned.
    """
    if not archive["found"]:
        raise UnreadableArchiveError(NOT_FOUND)
    compressed = (
        archive["file"] if "file" in archive else io.BytesIO(archive["payload"] or b"")
    )
    stream = _CachedXzStream(compressed, format=lzma.FORMAT_XZ)
    results = []
    try:
        tar = tarfile.open(fileobj=stream, mode="r:")
        while member := tar.next():
            # TarFile would otherwise cache the metadata of every member it has read.
            tar.members.clear()
            if member.isfile() and member.name == f"{archive['name']}.csv":
                results = [callback(tar, member)]
        # Iteration stops silently on a truncated archive, and the checksum is only verified at the end of the stream.
        is_complete = (
            stream.last_read == bytes(tarfile.BLOCKSIZE)
            and stream.tell() == tar.offset + tarfile.BLOCKSIZE
        )
        while stream.read(CHUNK_BYTES):
            pass
    except (tarfile.TarError, lzma.LZMAError, EOFError, ValueError) as error:
        raise UnreadableArchiveError(CORRUPT) from error
    if not is_complete:
        raise UnreadableArchiveError(CORRUPT)
    if not results:
        raise UnreadableArchiveError(NO_MEMBER)
    return results[0]


def open_member(archive: dict) -> BinaryIO:
    """Validate the archive and open ``{name}.csv``. Only members too large to buffer are decompressed twice."""

    def buffer_if_small(tar: tarfile.TarFile, member: tarfile.TarInfo) -> BinaryIO:
        content = tar.extractfile(member)
        return (
            io.BytesIO(content.read())
            if member.size <= BUFFERED_MEMBER_BYTES
            else content
        )

    return read_member(archive, buffer_if_small)


def split_csv(text: BinaryIO, chunk_bytes: int) -> Iterator[bytes]:
    """Split a CSV stream at record boundaries into one or more chunks, each starting with the header."""
    header, buffer = b"", text.read(chunk_bytes)
    # Growing the read size with the buffer keeps the runtime linear when a record exceeds the chunk size.
    while block := text.read(max(chunk_bytes, len(buffer) // 2)):
        if not header and (match := _HEADER.match(buffer)):
            header, buffer = match[0], buffer[match.end() :]
        boundary = (
            _WHOLE_RECORDS.match(buffer).end()
            if b'"' in buffer
            else buffer.rfind(b"\n") + 1
        )
        if (
            header
            and buffer[:boundary].strip(b"\r\n")
            and (buffer[boundary:] + block).strip(b"\r\n")
        ):
            yield header + buffer[:boundary]
            buffer = buffer[boundary:]
        buffer += block
    yield header + buffer


def _bloom_filter_payloads(
    responses_df: DataFrame, selected_df: DataFrame
) -> DataFrame:
    """Prefilter payloads by URL using a single-hash Bloom filter, stored as up to about a million 64-bit words."""
    word_index = expr(f"pmod(xxhash64(url), {_FILTER_BITS}) div 64").alias("cell")
    bit_mask = expr("shiftleft(1L, int(xxhash64(url) & 63))")
    bloom_df = broadcast(
        selected_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    return (
        responses_df.select("url", "payload", word_index)
        .join(bloom_df, "cell")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
    )


def _passthrough_schema(files: DataFrame) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in files.drop(*_CONSUMED).dtypes
    )


def _build_output_batch(
    batch: pa.RecordBatch, results: list[dict], columns: pa.Schema
) -> pa.RecordBatch:
    """Combine each result with the passthrough columns of its input ``row``."""
    row_indices = pa.array([result["row"] for result in results], pa.int64())
    passthrough = batch.select(
        [name for name in batch.column_names if name not in _CONSUMED]
    ).take(row_indices)
    result_batch = pa.RecordBatch.from_pylist(results, columns)
    return pa.RecordBatch.from_arrays(
        passthrough.columns + result_batch.columns,
        passthrough.schema.names + columns.names,
    )


def _iter_archive_chunks(archive: dict, chunk_bytes: int) -> Iterator[dict]:
    with (
        io.BufferedReader(open_file(archive["path"]), CHUNK_BYTES)
        if "path" in archive
        else nullcontext()
    ) as file:
        try:
            csv_stream = open_member(
                archive if file is None else {**archive, "file": file}
            )
        except UnreadableArchiveError as error:
            yield {"problem": str(error)}
        else:
            for chunk_no, body in enumerate(split_csv(csv_stream, chunk_bytes)):
                yield {"chunk_no": chunk_no, "body": body}


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks, buffered_bytes = [], 0
        for row_index, archive in enumerate(batch.to_pylist()):
            for chunk in _iter_archive_chunks(archive, chunk_bytes):
                chunks.append({"row": row_index, **chunk})
                buffered_bytes += len(chunk.get("body", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield _build_output_batch(batch, chunks, _CHUNK_COLUMNS)
                    chunks, buffered_bytes = [], 0
        yield _build_output_batch(batch, chunks, _CHUNK_COLUMNS)


def _store_file(archive: dict, files: FileSystem, root: str, unpack: bool) -> dict:
    staging_path = f"{root}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
    staged_metadata = {}

    def write_staging_file(content: BinaryIO) -> None:
        digest = hashlib.sha256()
        with files.open_output_stream(staging_path, compression=None) as target:
            staged_metadata["file_bytes"] = 0
            while block := content.read(CHUNK_BYTES):
                staged_metadata["file_bytes"] += target.write(block)
                digest.update(block)
        staged_metadata["file_sha256"] = digest.hexdigest()

    if unpack:
        try:
            read_member(
                archive, lambda tar, member: write_staging_file(tar.extractfile(member))
            )
        except UnreadableArchiveError as error:
            if staged_metadata:
                files.delete_file(staging_path)
            return {"status": str(error)}
        status = EXTRACTED
        file_name = f"{archive['name']}.csv"
    elif archive["payload"] is None:
        return {"status": NOT_FOUND}
    else:
        write_staging_file(io.BytesIO(archive["payload"]))
        status = STORED
        file_name = f"{archive['name']}.tar.xz"

    result = {"status": status, "file_name": file_name, **staged_metadata}
    path = _stored_path(root, archive | result)
    files.create_dir(path.rpartition("/")[0])
    files.move(staging_path, path)
    return {**result, "file_stamp": _file_fingerprint(files.get_file_info(path))}


def _stored_path(root: str, result: dict) -> str:
    subfolder = CSV_FOLDER if result["status"] == EXTRACTED else ARCHIVE_FOLDER
    return f"{root}/{subfolder}/source_id={result['source_id']}/{result['file_name']}"


def _file_fingerprint(file: FileInfo) -> str:
    return f"{file.size}@{file.mtime_ns}"


def _filter_intact_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(uri)

    def is_intact(result: dict) -> bool:
        fingerprint = result["file_stamp"]
        return fingerprint is None or fingerprint == _file_fingerprint(
            filesystem.get_file_info(_stored_path(root, result))
        )

    for batch in batches:
        yield batch.filter(list(map(is_intact, batch.to_pylist())))


def _store_batches(
    batches: Iterator[pa.RecordBatch], uri: str, unpack: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(uri)
    filesystem.create_dir(f"{root}/{STAGING_FOLDER}")
    for batch in batches:
        archives = enumerate(batch.to_pylist())
        results = [
            {"row": row_index, **_store_file(archive, filesystem, root, unpack)}
            for row_index, archive in archives
        ]
        yield _build_output_batch(batch, results, _FILE_COLUMNS)
