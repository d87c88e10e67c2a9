"""Read and write binary files of token ids with random access to individual documents.

Each document is a separate zstandard frame of little-endian ids. Short frames compress poorly on their own, so
all frames share one dictionary trained on serialized id arrays. The output directory contains:

``dictionary.zstd``
    The compression dictionary. Empty if the corpus was too small to train one.
``*.tokens``
    Magic bytes, the dictionary's SHA-256, and then the frames in ascending ``doc_id`` order.
``index``
    A Parquet table of each document's ``file``, ``offset``, ``length``, ``n_tokens`` and ``start`` (its global
    token offset). Only indexed files are read, so orphan files from failed or retried tasks are harmless.
``manifest.json``
    The dictionary and tokenizer hashes and the token id dtype. Written last.
"""

import hashlib
import json
import math
import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, xxhash64

from shotlake.functions.common import create_literal_df
from shotlake.llm.arrays import cut, lengths_to_offsets, run_offsets, slice_batches
from shotlake.llm.sampling import sample_by_label
from shotlake.llm.staging import Scratch, stage
from shotlake.llm.tokenizing import Encoder
from shotlake.sources.filesystem import Folder, escape_glob_path

DICTIONARY = "dictionary.zstd"
INDEX = "index"
MANIFEST = "manifest.json"

_MAGIC_BYTES = b"TOKZ0001"
# Dictionary training limits: maximum samples per document, maximum ids per sample, and minimum samples required.
_SAMPLES_PER_ROW = 8
_SAMPLE_IDS = 512
_FEWEST_SAMPLES = 16
_ENCODE_BYTES, _READ_BYTES = 4 << 20, 1 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    dictionary_bytes: int = 110 << 10,
    dictionary_rows: int = 2000,
    level: int = 3,
) -> None:
    """Tokenize each text in full and write the ids to ``path``, a new directory that must be accessible to PyArrow.

    The dictionary is trained on ``dictionary_rows`` documents, sampled by id and split into samples of 512 ids. A
    long document contributes eight evenly spaced samples. Training is skipped only with fewer than 16 samples. See
    :class:`~shotlake.llm.tokenizing.Encoder` for ``by_word``.

    A null text is treated as empty and encodes to just ``end_id``. Null document ids sort first. Rows with the same
    id are all written, ordered by text hash. Other columns are ignored. Empty input produces a complete output
    directory with no token files.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = Encoder(tokenizer_json, end_id, by_word).id_type
    encoder_config = spark.sparkContext.broadcast(
        {"arguments": (tokenizer_json, end_id, by_word)}
    )
    clean_docs = docs.select("doc_id", make_valid_utf8("text").alias("text"))

    dictionary = _train_dictionary(
        clean_docs, encoder_config, dictionary_rows, dictionary_bytes, level
    )
    fs, root = FileSystem.from_uri(folder.uri())
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{DICTIONARY}", compression=None) as output:
        output.write(dictionary)

    sort_keys = ["doc_id", xxhash64("text")]
    write_results = (
        clean_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_file, folder.uri(), encoder_config, dictionary, level),
            f"doc_id {clean_docs.dtypes[0][1]}, file string, offset long, length long, n_tokens long, start long",
        )
    )
    with Scratch(spark) as scratch:
        entries = scratch.stage(write_results)
        token_counts = sorted(entries.groupBy("file").sum("n_tokens").collect())
        token_offsets = [0, *accumulate(count for _, count in token_counts)]
        offset_rows = [
            {"file": name, "shift": offset}
            for (name, _), offset in zip(token_counts, token_offsets)
        ]
        index = entries.join(
            broadcast(create_literal_df(spark, offset_rows, "file string, shift long")),
            "file",
        )
        stage(
            index.withColumn("start", col("start") + col("shift")).select(
                entries.columns
            ),
            f"{path}/{INDEX}",
        )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "id_type": id_type.str,
        "end_id": end_id,
        "files": len(token_counts),
        "tokens": token_offsets[-1],
    }
    folder.create_text(MANIFEST, json.dumps(manifest, indent=2))


def read_tokens(
    spark: SparkSession, path: str, where: Column | str = "true", as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the documents whose index rows match ``where``.

    ``ids`` is an array, or with ``as_bytes`` a binary value of little-endian unsigned 32-bit integers. Only the
    requested frames are decoded. A mismatched dictionary or a corrupt frame raises an error.
    """
    folder = Folder(spark, path)
    if not folder.has(MANIFEST):
        raise FileNotFoundError(f"No write to {path} has finished.")
    manifest = json.loads(folder.read_text(MANIFEST))
    index = spark.read.parquet(f"{escape_glob_path(path)}/{INDEX}").filter(where)
    sorted_index = index.repartitionByRange(
        max(manifest["files"], 1), "start"
    ).sortWithinPartitions("start")
    schema = f"doc_id {index.dtypes[0][1]}, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return sorted_index.mapInArrow(
        partial(_read_frames, folder.uri(), manifest, as_bytes), schema
    )


def _get_encoder(recipe: Broadcast) -> Encoder:
    """Get or create the worker's encoder. It is stored on the broadcast value so later tasks reuse its word cache."""
    if "encoder" not in recipe.value:
        # Each task has one core, so the tokenizer's thread pool would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        recipe.value["encoder"] = Encoder(*recipe.value["arguments"])
    return recipe.value["encoder"]


def _train_dictionary(
    docs: DataFrame, recipe: Broadcast, max_docs: int, max_bytes: int, level: int
) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", limit=_ENCODE_BYTES):
            encoded_docs = _get_encoder(recipe).encode(batch["text"]).rows()
            yield pa.record_batch(
                {
                    "ids": [
                        sample
                        for ids in encoded_docs
                        for sample in _extract_dictionary_samples(ids)
                    ]
                }
            )

    sample_df = sample_by_label(
        docs, docs.select("doc_id", lit("any").alias("label")), max_docs
    )
    samples = sorted(
        bytes(row.ids)
        for row in sample_df.select("text")
        .mapInArrow(serialize, "ids binary")
        .collect()
    )
    if len(samples) < _FEWEST_SAMPLES:
        return b""
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=6, level=level
    ).as_bytes()


def _extract_dictionary_samples(ids: np.ndarray) -> list[bytes]:
    stride = max(_SAMPLE_IDS, math.ceil(len(ids) / _SAMPLES_PER_ROW))
    return [
        ids[start : start + _SAMPLE_IDS].tobytes()
        for start in range(0, len(ids), stride)
    ]


def _write_file(
    uri: str,
    recipe: Broadcast,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to its own token file and yield index rows with ``start`` relative to that file."""
    chunks = slice_batches(batches, "text", limit=_ENCODE_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, root = FileSystem.from_uri(uri)
    filename = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.tokens"
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True, write_dict_id=False
    )
    with fs.open_output_stream(f"{root}/{filename}", compression=None) as output:
        byte_offset, token_offset = (
            output.write(_MAGIC_BYTES + hashlib.sha256(dictionary).digest()),
            0,
        )
        for batch in chain([first_chunk], chunks):
            ids = _get_encoder(recipe).encode(batch["text"])
            frames = [compressor.compress(row.tobytes()) for row in ids.rows()]
            frame_offsets = byte_offset + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            output.write(b"".join(frames))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(filename, batch.num_rows),
                    "offset": frame_offsets[:-1],
                    "length": np.diff(frame_offsets),
                    "n_tokens": ids.lengths(),
                    "start": token_offset + ids.offsets[:-1],
                }
            )
            byte_offset, token_offset = frame_offsets[-1], token_offset + len(
                ids.values
            )


def _read_frames(
    uri: str, manifest: dict, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{root}/{DICTIONARY}") as source:
        dictionary = source.read()
    header = _MAGIC_BYTES + hashlib.sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for filename, read_groups in groupby(
        _coalesce_reads(batches), lambda entries: entries["file"][0].as_py()
    ):
        with fs.open_input_file(f"{root}/{filename}") as source:
            if source.read(len(header)) != header:
                raise ValueError(f"{filename} was not written with this dictionary.")
            for entries in read_groups:
                offsets, lengths = (
                    entries["offset"].to_pylist(),
                    entries["length"].to_pylist(),
                )
                data = memoryview(
                    source.read_at(offsets[-1] + lengths[-1] - offsets[0], offsets[0])
                )
                frames = (
                    data[offset - offsets[0] :][:length]
                    for offset, length in zip(offsets, lengths)
                )
                rows = [
                    np.frombuffer(decompressor.decompress(frame), manifest["id_type"])
                    for frame in frames
                ]
                ids = [
                    row.astype("<u4").tobytes() if as_bytes else row.astype(np.int32)
                    for row in rows
                ]
                yield entries.select(["doc_id", "start"]).append_column(
                    "ids", pa.array(ids)
                )


def _coalesce_reads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group sorted index rows whose frames start in the same 1 MiB block of a file, so each group takes one read."""
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        offsets = batch["offset"].to_numpy()
        yield from cut(
            batch,
            np.union1d(run_offsets(file_ids), run_offsets(offsets // _READ_BYTES)),
        )
