"""Vectorized formatting of conversations as training text with a loss mask.

No per-turn strings are built. Output offsets are computed from each batch's segment lengths, then markers,
roles and texts are each copied in one step into a single preallocated Arrow buffer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
)

from shotlake.llm.arrays import (
    SLICE_BYTES,
    cut,
    index_ranges,
    lengths_to_offsets,
    run_offsets,
    text_bytes,
)
from shotlake.llm.staging import with_join_hint, stage
from shotlake.operators.ordering import SLICE, SLICE_ROW, sort_into_slices

_ESCAPE = "\\"
_SPAN = ("start", "length", "byte_start", "byte_length")


@dataclass(frozen=True)
class Template:
    """A chat template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    These markers and the ``reserved`` strings are escaped in roles and texts: a backslash is inserted after
    their first character, and existing backslashes are doubled. The loss mask covers the texts of
    ``trained_roles``, plus their end marker if ``train_turn_end`` is set.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self):
        controls = self.controls()
        if any(len(control) < 2 or _ESCAPE in control for control in controls):
            raise ValueError(
                "A control string needs two characters and may hold no backslash."
            )
        if any(control[0] in other[1:] for control in controls for other in controls):
            raise ValueError(
                "The first character of a control string may not occur later in any of them."
            )
        if sum(
            other.startswith(control) for control in controls for other in controls
        ) > len(controls):
            raise ValueError("No control string may begin with another.")

    def controls(self) -> tuple[str, ...]:
        """Return all control strings that need escaping."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)


def escape(text: Column, template: Template = Template()) -> Column:
    """Break up every control string in a text, such that :func:`unescape` restores it."""
    text = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
    for control in template.controls():
        text = replace(text, lit(control), lit(control[0] + _ESCAPE + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """Restore text that was escaped by :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    part_turns: int = 1024,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as a ``text`` with its ``loss_spans``.

    Each span has a zero-based ``start`` and a ``length`` in code points, plus ``byte_start`` and ``byte_length``
    in UTF-8 bytes. A short conversation produces one row with its ``conv_id``, ``part`` 0 and ``is_last`` set.
    A long one is split across tasks into consecutive parts, whose texts concatenate to the full text. A part has at
    most ``part_turns`` turns, and all but its last turn fit in ``part_bytes``. Individual turns are never split.

    Null roles and texts are treated as empty, null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_turns = sort_array(
        collect_list(struct("unnumbered", "turn", "role", "text"))
    )
    estimated_bytes = F.sum(octet_length("text") + 32).alias("bytes")
    is_last = bool_or("is_last").alias("is_last")
    parts = _assign_parts(rows, part_turns, part_bytes).groupBy("conversation", "part")
    parts = parts.agg(sorted_turns.alias("turns"), estimated_bytes, is_last).select(
        "conversation.conv_id",
        "part",
        "is_last",
        "bytes",
        transform("turns", lambda turn: escape(turn.role, template)).alias("roles"),
        transform("turns", lambda turn: escape(turn.text, template)).alias("texts"),
        transform("turns", lambda turn: turn.role.isin(*template.trained_roles)).alias(
            "trained"
        ),
    )
    span_schema = ", ".join(f"{name}: long" for name in _SPAN)
    part_schema = f"part long, is_last boolean, text string, loss_spans array<struct<{span_schema}>>"
    return parts.mapInArrow(
        partial(_assemble_batches, template),
        f"conv_id {parts.dtypes[0][1]}, {part_schema}",
    )


def parse_conversations(
    formatted: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse formatted rows, adding their unescaped ``turns`` (``role``, ``text``) and ``loss_texts``."""

    def split_on_marker(text: Column, marker: str) -> Column:
        return split(text, rf"\Q{marker}\E")

    def parse_turn(turn: Column) -> Column:
        fields = split_on_marker(
            substr(turn, lit(len(template.turn_start) + 1)), template.text_start
        )
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    def extract_loss_texts(raw_bytes: Column) -> Column:
        segments = transform(
            "loss_spans",
            lambda span: substring(raw_bytes, span.byte_start + 1, span.byte_length),
        )
        return transform(segments, lambda segment: unescape(segment.cast("string")))

    turns = F.filter(
        split_on_marker(col("text"), template.turn_end), lambda turn: turn != ""
    )
    # Indexing by code point scans the text, so cast it to binary once and slice the spans by byte offset.
    loss_texts = transform(array(col("text").cast("binary")), extract_loss_texts)[0]
    return formatted.withColumns(
        {"turns": transform(turns, parse_turn), "loss_texts": loss_texts}
    )


def _assign_parts(rows: DataFrame, part_turns: int, part_bytes: int) -> DataFrame:
    """Add ``part`` and set ``is_last`` on at least one turn of the final part. Only long conversations need sorting.

    Each turn is weighted by its byte length, clamped between ``ceil(part_bytes / part_turns)`` and ``part_bytes``.
    """
    turn_bytes = octet_length("role").cast("long") + octet_length("text")
    weight = least(
        greatest(turn_bytes, lit(math.ceil(part_bytes / part_turns))), lit(part_bytes)
    )
    totals = rows.groupBy("conversation").agg(F.sum(weight).alias("room"))
    long_conversations = stage(
        totals.filter(col("room") > part_bytes).select("conversation")
    )
    single_part_columns = {"part": lit(0).cast("long"), "is_last": lit(True)}
    if long_conversations.isEmpty():
        return rows.withColumns(single_part_columns)
    long_conversations = with_join_hint(long_conversations)
    # Materialize a unique ID as a stable tiebreaker, so that duplicate rows can also be split across tasks.
    turns = stage(
        rows.join(long_conversations, "conversation", "left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    sliced = sort_into_slices(turns, turns.columns)
    slice_key = ["conversation", SLICE]
    conversation_window = Window.partitionBy("conversation")
    slice_offsets = (
        sliced.groupBy(slice_key)
        .agg(F.sum(weight).alias("room"))
        .select(
            *slice_key,
            (
                F.sum("room").over(conversation_window.orderBy(SLICE)) - col("room")
            ).alias("earlier"),
            F.sum("room").over(conversation_window).alias("total"),
        )
    )
    end_offset = col("earlier") + F.sum(weight).over(
        Window.partitionBy(slice_key).orderBy(SLICE_ROW)
    )
    assigned = sliced.join(slice_offsets, slice_key).withColumns(
        {"start": end_offset - weight, "is_last": end_offset == col("total")}
    )
    assigned = assigned.select(
        *rows.columns, expr(f"start div {part_bytes}").alias("part"), "is_last"
    )
    return (
        rows.join(long_conversations, "conversation", "left_anti")
        .withColumns(single_part_columns)
        .unionByName(assigned)
    )


def _assemble_batches(
    template: Template, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in cut(
            batch,
            run_offsets(
                lengths_to_offsets(batch["bytes"].to_numpy())[:-1] // SLICE_BYTES
            ),
        ):
            yield _assemble_batch(template, chunk)


def _assemble_batch(template: Template, batch: pa.RecordBatch) -> pa.RecordBatch:
    roles = batch["roles"].flatten()
    texts = batch["texts"].flatten()
    turn_start, text_start, turn_end = (
        pa.repeat(marker, len(texts)) for marker in template.controls()[:3]
    )
    segments = [turn_start, roles, text_start, texts, turn_end]
    text_column = 3
    turn_offsets = lengths_to_offsets(pc.list_value_length(batch["texts"]).to_numpy())

    sources = [text_bytes(segment) for segment in segments]
    byte_offsets = lengths_to_offsets(
        np.column_stack([source.lengths() for source in sources]).ravel()
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for column, source in enumerate(sources):
        output[
            index_ranges(byte_offsets[column : -1 : len(segments)], source.lengths())
        ] = source.values
    row_offsets = pa.py_buffer(byte_offsets[turn_offsets * len(segments)])
    formatted = pa.LargeStringArray.from_buffers(
        batch.num_rows, row_offsets, buffer
    ).cast(pa.string())

    char_offsets = lengths_to_offsets(
        np.column_stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments]
        ).ravel()
    )
    trained_turns = np.flatnonzero(
        batch["trained"].flatten().to_numpy(zero_copy_only=False)
    )
    span_offsets = np.searchsorted(trained_turns, turn_offsets)
    loss_segments = trained_turns * len(segments) + text_column
    fields = []
    for offsets in char_offsets, byte_offsets:
        fields.append(
            offsets[loss_segments]
            - np.repeat(
                offsets[turn_offsets[:-1] * len(segments)], np.diff(span_offsets)
            )
        )
        fields.append(
            offsets[loss_segments + 1 + template.train_turn_end]
            - offsets[loss_segments]
        )
    spans = pa.ListArray.from_arrays(
        pa.array(span_offsets, pa.int32()), pa.StructArray.from_arrays(fields, _SPAN)
    )
    keys = batch.select(["conv_id", "part", "is_last"])
    return keys.append_column("text", formatted).append_column("loss_spans", spans)
