"""Read a single CSV file in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot tell whether it is inside a quoted field, so the file is read twice:

1. Each byte range is summarised independently: its effect on the quote state, and the offset of its first record
   for either initial state.
2. A prefix scan over these summaries, a few numbers per range, resolves each range's actual initial state. This
   determines the splits, which are aligned to record boundaries and read independently.

Counting quotes is not enough, because a quote opens a field only at the start of that field (consider ``6'7",tall``).
Instead, the state depends on odd-length runs of quotes. A run after a comma or line break toggles the state
(``flips``): it opens a field, or closes one that ends in that character. Any other run resets the state to unquoted
(``settles``), whether it closes a field or is a literal character. Even-length runs are escaped quotes or empty
fields and leave the state unchanged.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from shotlake.session import register_pickle_by_value
from shotlake.sources.filesystem import open_file

register_pickle_by_value(__name__)

SPLIT_BYTES = 32 << 20

# A record over this limit indicates an unclosed quote. Only a prefix is kept, for debugging.
MAX_RECORD_BYTES, _EVIDENCE_BYTES = 32 << 20, 1024

_QUOTE, _COMMA, _LINE_FEED = b'",\n'
_SUMMARY = pa.schema(
    {
        "settles": pa.bool_(),
        "flips": pa.int64(),
        "start_if_outside": pa.int64(),
        "start_if_inside": pa.int64(),
    }
)


class QuoteRuns(NamedTuple):
    """The offsets (``places``) of odd-length quote runs, with the quote state before each run and after the last.

    For each state, ``settled`` is whether a reset has occurred, and ``flips`` counts the toggles since the last
    reset or the start of the buffer.
    """

    places: np.ndarray
    settled: np.ndarray
    flips: np.ndarray

    def inside(
        self, offsets: np.ndarray | int, starts_in_quotes: bool = False
    ) -> np.ndarray:
        """Return whether each offset is inside a quoted field. Offsets must not point at quote characters."""
        run_indices = np.searchsorted(self.places, offsets)
        return (
            self.flips[run_indices] + (starts_in_quotes & ~self.settled[run_indices])
        ) % 2 == 1


def find_quote_runs(data: np.ndarray, previous_byte: int = _LINE_FEED) -> QuoteRuns:
    """Find the odd-length quote runs in ``data``, which follows ``previous_byte``. Skip a run that began earlier."""
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    preceding_bytes = np.where(run_offsets > 0, data[run_offsets - 1], previous_byte)
    run_offsets = run_offsets[preceding_bytes != _QUOTE]
    preceding_bytes = preceding_bytes[preceding_bytes != _QUOTE]
    run_indices = np.arange(len(run_offsets) + 1)
    last_reset = np.maximum.accumulate(
        run_indices
        * np.append(
            False, (preceding_bytes != _COMMA) & (preceding_bytes != _LINE_FEED)
        )
    )
    return QuoteRuns(run_offsets, last_reset > 0, run_indices - last_reset)


def find_record_ends(
    data: np.ndarray, quote_runs: QuoteRuns, starts_in_quotes: bool = False
) -> np.ndarray:
    """Return the offset just past each line feed outside a quoted field."""
    line_feeds = np.flatnonzero(data == _LINE_FEED)
    return line_feeds[~quote_runs.inside(line_feeds, starts_in_quotes)] + 1


def plan_splits(
    files: DataFrame, num_tasks: int, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Plan record-aligned splits (``url``, ``start``, ``end``) of about ``split_bytes`` each.

    ``files`` contains each file's ``url``, ``size`` and ``first_record`` offset. A range in which no record
    starts is merged into the previous split.
    """
    offsets = sequence("first_record", col("size") - 1, lit(split_bytes))
    ranges_df = (
        files.filter("first_record < size")
        .withColumn("offset", explode(offsets))
        .repartition(num_tasks)
    )
    schema = f"{ranges_df.schema.toDDL()}, settles boolean, flips long, start_if_outside long, start_if_inside long"
    summaries_df = ranges_df.mapInArrow(partial(_summarise_ranges, split_bytes), schema)

    file_window = Window.partitionBy("url").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flips_before_reset = zeroifnull(
        F.max(when(col("settles"), col("flipped"))).over(preceding_window)
    )
    start = (
        when(col("offset") == col("first_record"), col("offset"))
        .when((col("flipped") - flips_before_reset) % 2 == 1, col("start_if_inside"))
        .otherwise(col("start_if_outside"))
    )
    starts_df = summaries_df.withColumn(
        "flipped", zeroifnull(F.sum("flips").over(preceding_window))
    ).withColumn("start", start)
    end = coalesce(lead("start").over(file_window), "size")
    return starts_df.filter("start < size").select("url", "start", end.alias("end"))


def read_records(splits_df: DataFrame, num_tasks: int) -> DataFrame:
    """Read the splits into ``url`` and ``record`` rows, stripping line endings and skipping empty lines.

    Records over 32 MB are never fully loaded into memory. They are truncated and flagged with a ``problem``.
    """
    read_splits = partial(_read_splits, MAX_RECORD_BYTES)
    records_df = splits_df.repartition(num_tasks).mapInArrow(
        read_splits, "url string, record binary, is_cut boolean"
    )
    error = when(col("is_cut"), f"record exceeds {MAX_RECORD_BYTES} bytes")
    return records_df.select(
        "url", col("record").cast("string"), error.alias("problem")
    )


def summarise_range(file: pa.NativeFile, offset: int, length: int) -> dict:
    """Return a byte range's effect on the quote state and its first record offset, if any, for each initial state."""
    previous_byte = file.read_at(1, offset - 1)[0] if offset else _LINE_FEED
    content = file.read_at(length, offset)
    if content.endswith(b'"'):
        content += b'"' * (_count_consecutive_quotes(file, offset + len(content)) % 2)
    data = np.frombuffer(content, np.uint8)
    quote_runs = find_quote_runs(data, previous_byte)
    starts = (
        next(iter(offset + find_record_ends(data, quote_runs, in_quotes)[:1]), None)
        for in_quotes in (False, True)
    )
    return dict(
        zip(_SUMMARY.names, [quote_runs.settled[-1], quote_runs.flips[-1], *starts])
    )


def _count_consecutive_quotes(file: pa.NativeFile, offset: int) -> int:
    end = offset
    while (block := file.read_at(4096, end)).startswith(b'"'):
        end += len(block) - len(block.lstrip(b'"'))
    return end - offset


def _summarise_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = []
        for row in batch.to_pylist():
            with open_file(row["url"]) as file:
                summaries.append(
                    row | summarise_range(file, row["offset"], split_bytes)
                )
        yield pa.RecordBatch.from_pylist(
            summaries, pa.schema([*batch.schema, *_SUMMARY])
        )


def _read_splits(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_file(split["url"]) as file:
            for records, is_truncated in split_records(
                file, split["start"], split["end"], longest
            ):
                urls, truncated_flags = (
                    pa.repeat(value, len(records))
                    for value in (split["url"], is_truncated)
                )
                yield pa.record_batch(
                    {"url": urls, "record": records, "is_cut": truncated_flags}
                )


def split_records(
    file: pa.NativeFile, start: int, end: int, longest: int
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield ``(records, is_truncated)`` pairs for a split, reading at most ``longest`` bytes at a time."""
    while start < end:
        content = file.read_at(min(end - start, longest), start)
        data = np.frombuffer(content, np.uint8)
        record_ends = find_record_ends(data, find_quote_runs(data))
        if end - start <= longest:
            record_ends = np.append(record_ends, len(data))
        if len(record_ends):
            yield _strip_line_endings(content, record_ends), False
            start = end if end - start <= longest else start + int(record_ends[-1])
        else:
            yield pa.array([content[:_EVIDENCE_BYTES]]), True
            start = _find_next_record_start(file, start, end, longest)


def _find_next_record_start(
    file: pa.NativeFile, start: int, end: int, step: int
) -> int:
    """Return the offset of the record after the one at ``start``, or ``end`` if there is none."""
    in_quotes = False
    for offset in range(start, end, step):
        summary = summarise_range(file, offset, step)
        if next_start := summary[
            "start_if_inside" if in_quotes else "start_if_outside"
        ]:
            return int(next_start)
        in_quotes = (summary["flips"] + (in_quotes and not summary["settles"])) % 2 == 1
    return end


def _strip_line_endings(content: bytes, record_ends: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.append(0, record_ends).astype(np.int32))
    lines = pa.Array.from_buffers(
        pa.string(), len(record_ends), [None, offsets, pa.py_buffer(content)]
    )
    records = pc.ascii_rtrim(lines, "\r\n").view(pa.binary())
    return records.filter(pc.greater(pc.binary_length(records), 0))
