"""Parse CSV text in a ``body`` column into typed, validated records.

Columns are resolved by upper-case name against each file's header, because the schema drifts between
files. A file with no records produces one quarantined row with the reason, so every file is accounted
for. A file's other columns are passed through to its records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from shotlake.functions.common import concat_matching_names
from shotlake.functions.text import (
    CSV_RECORD,
    csv_fields,
    parse_csv_header,
    split_csv_records,
    parse_integer,
)
from shotlake.operators.screening import VERDICT_COLUMN, is_accepted, validate_rows
from shotlake.operators.shots import SHOT_NUMERIC_COLUMNS, missing_values_reason

SHOT_CSV_SCHEMA = """
    game_id bigint, game_event_id int, loc_x int, loc_y int, shot_made_flag int, shot_attempted_flag int,
    player_id bigint, team_id bigint, shot_type string"""
NEEDED_SHOT_COLUMNS = (*SHOT_NUMERIC_COLUMNS, "shot_type")

LONG_BODY_BYTES, CHUNK_RECORDS = 1 << 20, 5000

_ADDED_COLUMNS = ("column_count", "record_no", "raw_record", "reason")
# Exceeds the number of records that fit in Spark's maximum string length.
_ALL_RECORDS = 2**30


def parse_shot_records(files: DataFrame) -> DataFrame:
    """Parse shot files, truncating numbers toward zero and quarantining records that lack a required number."""
    schema = StructType.fromDDL(SHOT_CSV_SCHEMA)
    return _validate_records(
        _parse_records(files, schema, NEEDED_SHOT_COLUMNS, truncate=True),
        missing_values_reason(),
    )


def parse_typed_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV files using ``schema``. Values that are missing or cannot be cast become null."""
    return _validate_records(
        _parse_records(files, schema, needed=(), truncate=False), lit(None)
    )


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each large ``body`` at record boundaries into rows with the header and a ``records_before`` offset."""
    body = col("body")
    record_groups = regexp_extract_all(
        body, lit(rf"(?:{CSV_RECORD}[\r\n]*+){{1,{CHUNK_RECORDS}}}+"), 0
    )
    chunks = when(octet_length(body) > LONG_BODY_BYTES, record_groups).otherwise(
        array(body)
    )
    passthrough_columns = files.drop("body").columns
    return (
        files.withColumn("first_record", regexp_extract(body, CSV_RECORD, 0))
        .select(
            *passthrough_columns,
            "first_record",
            posexplode_outer(chunks).alias("chunk_no", "chunk"),
        )
        .select(
            *passthrough_columns,
            greatest(col("chunk_no") * CHUNK_RECORDS - 1, lit(0)).alias(
                "records_before"
            ),
            concat_ws(
                "\n", when(col("chunk_no") > 0, col("first_record")), "chunk"
            ).alias("body"),
        )
    )


def profile_files(
    files: DataFrame, needed: Sequence[str] = NEEDED_SHOT_COLUMNS
) -> DataFrame:
    """Compute each file's ``column_count``, ``row_count``, ``ragged_rows`` and ``missing_columns``."""
    parsed_df = files.withColumns(
        {"header": parse_csv_header(col("body")), "records": _data_records()}
    )
    ragged_records = F.filter(
        "records", lambda record: array_size(csv_fields(record)) != array_size("header")
    )
    return parsed_df.select(
        *files.drop("body").columns,
        array_size("header").alias("column_count"),
        array_size("records").cast("long").alias("row_count"),
        array_size(ragged_records).cast("long").alias("ragged_rows"),
        _missing_columns(needed).alias("missing_columns"),
    )


def cast_field(text: Column, data_type: DataType, truncate: bool) -> Column:
    """Cast a CSV field to ``data_type``, returning null if it is empty or cannot be cast."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString(), truncate)
    return nullif(text, lit("")).try_cast(data_type)


def _data_records() -> Column:
    return F.slice(split_csv_records(coalesce("body", lit(""))), 2, _ALL_RECORDS)


def _missing_columns(needed: Sequence[str]) -> Column:
    return concat_matching_names(
        {name.upper(): ~array_contains("header", name.upper()) for name in needed}
    )


def _parse_records(
    files: DataFrame, schema: StructType, needed: Sequence[str], truncate: bool
) -> DataFrame:
    """Return one row per record, with its ``raw_record`` and any file-level rejection ``reason``."""
    passthrough_columns = files.drop("body", "problem").columns
    if conflicts := sorted(
        {*passthrough_columns, *_ADDED_COLUMNS, VERDICT_COLUMN}
        & {name.lower() for name in schema.names}
    ):
        raise ValueError(f"The column names {conflicts} are reserved.")
    missing = _missing_columns(needed)
    reason = coalesce(
        col("problem") if "problem" in files.columns else lit(None),
        when(array_size("header") == 0, "empty file"),
        when(missing != "", concat(lit("header lacks "), missing)),
    )
    indexes = array(
        *(
            (array_position("header", name.upper()) - 1).cast("int")
            for name in schema.names
        )
    )
    # Resolve the header once per file, before exploding the records.
    header_columns = {
        "reason": reason,
        "column_count": array_size("header"),
        "indexes": indexes,
    }
    raw_columns = {
        f"text_{i}": get("fields", col("indexes")[i]) for i in range(len(schema))
    }
    typed_columns = [
        cast_field(col(raw_name), field.dataType, truncate).alias(field.name)
        for raw_name, field in zip(raw_columns, schema)
    ]
    return (
        files.withColumn("header", parse_csv_header(col("body")))
        .withColumns(header_columns)
        .select(
            *passthrough_columns,
            *header_columns,
            posexplode_outer(_data_records()).alias("record_no", "raw_record"),
        )
        .withColumns(
            {"record_no": col("record_no") + 1, "fields": csv_fields(col("raw_record"))}
        )
        .withColumns(raw_columns)
        .select(*passthrough_columns, *typed_columns, *_ADDED_COLUMNS)
    )


def _validate_records(records: DataFrame, record_error: Column) -> DataFrame:
    reason = coalesce(
        "reason", when(col("raw_record").isNull(), "no records"), record_error
    )
    return validate_rows(records, reason).withColumn(
        "raw_record", when(~is_accepted(), col("raw_record"))
    )
