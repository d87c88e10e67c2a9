"""Read standalone shot CSV files of any size with Spark's CSV reader, allowing for schema drift.

The reader binds columns by position, so files are grouped by header and each group is scanned separately. It
cannot split files with multiline fields, so large files are first split into records by
:mod:`~shotlake.sources.csv_splits`.
"""

import codecs
import csv
import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, from_csv, lit, when
from pyspark.sql.types import StructType

from shotlake.functions.common import create_literal_df, union_by_name
from shotlake.operators.screening import is_accepted, validate_rows
from shotlake.operators.shots import missing_values_reason
from shotlake.session import checkpoint, register_pickle_by_value
from shotlake.sources.csv_bodies import NEEDED_SHOT_COLUMNS, SHOT_CSV_SCHEMA, cast_field
from shotlake.sources.csv_splits import (
    SPLIT_BYTES,
    find_quote_runs,
    plan_splits,
    read_records,
    find_record_ends,
)
from shotlake.sources.filesystem import inspect_files, escape_glob_path, open_file
from shotlake.sources.listing import estimate_read_tasks

register_pickle_by_value(__name__)

MAX_HEADER_BYTES = 16 << 10

# Set lineSep to LF explicitly. Auto-detection would merge records in files with mixed line endings.
_FIELD_OPTIONS = {"escape": '"'}
_DIALECT = {**_FIELD_OPTIONS, "header": True, "lineSep": "\n"}

_HEADER_INFO_DDL = (
    "url string, problem string, header array<string>, first_record long, size long"
)
_HEADER_INFO_ARROW_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "first_record": pa.int64(),
        "size": pa.int64(),
    }
)


class _HeaderInfo(NamedTuple):
    """A file's header metadata. If ``problem`` is set, the file has no readable records."""

    problem: str | None
    header: Sequence[str] = ()
    follows_empty_lines: bool = False
    first_record: int = 0
    size: int = 0


def read_shot_files(
    spark: SparkSession,
    uris: Sequence[str],
    quoted_line_breaks: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read shot files into validated records with their source ``url``, typed as in ``parse_shot_records``.

    A file with no records or an unreadable header produces one quarantined row. Files larger than
    ``split_bytes`` are read by multiple tasks, after an initial pass to find record boundaries. Set
    ``quoted_line_breaks=False`` to skip that pass when there are no multiline fields.
    """
    rejected_files = []
    scan_groups = defaultdict(list)
    split_groups = defaultdict(list)
    # Spark scans report paths without the slashes of an empty authority. Normalise URIs so all rows match.
    uris = [uri.replace(":///", ":/", 1) for uri in uris]
    for uri, header_json in inspect_files(
        spark, uris, lambda file: json.dumps(_read_header_info(file))
    ).items():
        info = _HeaderInfo(*json.loads(header_json))
        if info.problem:
            rejected_files.append({"url": uri, "reason": info.problem})
        elif info.follows_empty_lines or (
            quoted_line_breaks and info.size > split_bytes
        ):
            split_groups[tuple(info.header)].append(
                {"url": uri, "first_record": info.first_record, "size": info.size}
            )
        else:
            scan_groups[tuple(info.header)].append(escape_glob_path(unquote(uri)))
    dfs = [create_literal_df(spark, rejected_files, "url string, reason string")]
    dfs += (
        _select_shot_columns(_scan(spark, paths, header, quoted_line_breaks), header)
        for header, paths in scan_groups.items()
    )
    dfs += (
        _select_shot_columns(_scan_splits(spark, files, header, split_bytes), header)
        for header, files in split_groups.items()
    )
    return _validate_records(spark, dfs)


def read_listed_shot_files(
    files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read shot files like :func:`read_shot_files`, from a DataFrame with any number of ``url`` values.

    Only one row per distinct header is collected to the driver.
    """
    spark = files.sparkSession
    headers_df = checkpoint(
        files.select("url").mapInArrow(_read_header_batches, _HEADER_INFO_DDL)
    )
    readable_df = headers_df.filter("problem IS NULL")
    header_stats = (
        readable_df.groupBy("header")
        .agg(count("*"), F.sum("size"), F.max("size"))
        .collect()
    )
    dfs = [
        headers_df.filter("problem IS NOT NULL").selectExpr("url", "problem AS reason")
    ]
    for header, file_count, total_bytes, max_file_bytes in header_stats:
        group_df = readable_df.filter(col("header") == lit(header)).select(
            "url", "first_record", "size"
        )
        splits_df = group_df.filter(col("size") <= split_bytes).toDF(
            "url", "start", "end"
        )
        num_tasks = estimate_read_tasks(spark, file_count, total_bytes)
        if max_file_bytes > split_bytes:
            splits_df = splits_df.union(
                plan_splits(
                    group_df.filter(col("size") > split_bytes), num_tasks, split_bytes
                )
            )
        dfs.append(
            _select_shot_columns(
                _parse_records(read_records(splits_df, num_tasks), header), header
            )
        )
    return _validate_records(spark, dfs)


def _validate_records(spark: SparkSession, dfs: Sequence[DataFrame]) -> DataFrame:
    schema = StructType.fromDDL(SHOT_CSV_SCHEMA)
    raw_ddl = ", ".join(
        f"{name} string" for name in ["url", *schema.names, "raw_record", "reason"]
    )
    raw_df = union_by_name([create_literal_df(spark, [], raw_ddl).limit(0), *dfs])
    typed_columns = {
        field.name: cast_field(col(field.name), field.dataType, truncate=True)
        for field in schema
    }
    validated_df = validate_rows(
        raw_df.withColumns(typed_columns), coalesce("reason", missing_values_reason())
    )
    return validated_df.withColumn(
        "raw_record", when(~is_accepted(), col("raw_record"))
    )


def _read_header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        header_rows = []
        for url in batch["url"].to_pylist():
            with open_file(url) as file:
                header_rows.append({"url": url, **_read_header_info(file)._asdict()})
        yield pa.RecordBatch.from_pylist(header_rows, _HEADER_INFO_ARROW_SCHEMA)


def _read_header_info(file: pa.NativeFile) -> _HeaderInfo:
    content = file.read(MAX_HEADER_BYTES)
    without_bom = content.removeprefix(codecs.BOM_UTF8)
    text = without_bom.lstrip(b"\r\n")
    data = np.frombuffer(text, np.uint8)
    quote_runs = find_quote_runs(data)
    record_ends = find_record_ends(data, quote_runs)
    if not len(record_ends) and quote_runs.inside(len(data)):
        return _HeaderInfo("header has an unclosed quote")
    if not len(record_ends) and len(content) < file.size():
        return _HeaderInfo(f"header exceeds {MAX_HEADER_BYTES} bytes")
    header_length = int(record_ends[0]) if len(record_ends) else len(text)
    try:
        header = next(csv.reader([text[:header_length].decode(errors="replace")]))
    except csv.Error:
        return _HeaderInfo("header has a stray carriage return")
    first_record_offset = file.seek(len(content) - len(text) + header_length)
    if not any(
        block.strip(b"\r\n") for block in iter(lambda: file.read(MAX_HEADER_BYTES), b"")
    ):
        return _HeaderInfo(_header_error(header) or "no records")
    return _HeaderInfo(
        None, header, len(text) < len(without_bom), first_record_offset, file.size()
    )


def _header_error(header: Sequence[str]) -> str | None:
    missing = ",".join(
        name.upper() for name in NEEDED_SHOT_COLUMNS if name.upper() not in header
    )
    return (f"header lacks {missing}" if header else "empty file") if missing else None


def _positional_schema(header: Sequence[str]) -> str:
    return ", ".join(f"field_{i} string" for i in range(len(header)))


def _scan(
    spark: SparkSession, paths: list[str], header: Sequence[str], multiline: bool
) -> DataFrame:
    """Scan files that share a header, returning each record's ``url``, a null ``problem`` and its fields."""
    raw_df = spark.read.options(**_DIALECT).csv(
        paths, _positional_schema(header), multiLine=multiline
    )
    non_empty_df = raw_df.filter(r"field_0 IS DISTINCT FROM '\r'")
    return non_empty_df.selectExpr(
        "_metadata.file_path AS url", "string(NULL) AS problem", "*"
    )


def _scan_splits(
    spark: SparkSession, files: list[dict], header: Sequence[str], split_bytes: int
) -> DataFrame:
    """Scan files like :func:`_scan`, with one task per split.

    Splits smaller than the default size may share tasks, spread across the cluster's cores.
    """
    num_splits, default_num_splits = (
        sum(math.ceil(file["size"] / size) for file in files)
        for size in (split_bytes, SPLIT_BYTES)
    )
    num_tasks = min(
        num_splits, max(default_num_splits, spark.sparkContext.defaultParallelism)
    )
    records_df = read_records(
        plan_splits(
            spark.createDataFrame(pa.Table.from_pylist(files)), num_tasks, split_bytes
        ),
        num_tasks,
    )
    return _parse_records(records_df, header)


def _parse_records(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    parsed_df = records_df.withColumn(
        "fields", from_csv("record", _positional_schema(header), _FIELD_OPTIONS)
    )
    return parsed_df.select("url", "problem", "fields.*")


def _select_shot_columns(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Select the shot columns present in the header as strings, with any header or read error as ``reason``."""
    fields = records_df.drop("url", "problem").columns
    shot_columns = StructType.fromDDL(SHOT_CSV_SCHEMA).names
    column_exprs = {
        name: fields[header.index(name.upper())]
        for name in shot_columns
        if name.upper() in header
    }
    column_exprs["raw_record"] = f"array_join(array({', '.join(fields)}), ',', '')"
    return records_df.select(
        "url",
        *(
            F.expr(rf"trim(TRAILING '\r' FROM {expr}) AS {name}")
            for name, expr in column_exprs.items()
        ),
        coalesce(lit(_header_error(header)), "problem").alias("reason"),
    )
