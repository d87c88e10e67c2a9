"""Read and validate input tables. Each is ``NAME.parquet`` in the data folder, either a file or a folder of files."""

import hashlib
import uuid
from collections.abc import Iterable, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from shotlake.session import register_pickle_by_value
from shotlake.sources.filesystem import (
    Folder,
    resolve_arrow_path,
    inspect_files,
    escape_glob_path,
    reachable_by_arrow,
)

register_pickle_by_value(__name__)

# Timestamps are timezone-naive and interpreted as UTC.
SCHEMAS = {
    "shot_detail": """
        game_id bigint, game_event_id int, season int, game_date date, player_id bigint, team_id bigint,
        period_no int, minutes_remaining int, seconds_remaining int, action_type string, shot_type string,
        loc_x int, loc_y int, shot_attempted_flag int, shot_made_flag int, landed_at timestamp_ntz""",
    "hustle_player": """
        player_id bigint, season int, player_name string, team_id bigint, games_played int,
        minutes_played double, contested_shots_2pt bigint, contested_shots_3pt bigint, deflections bigint,
        fetched_at timestamp_ntz""",
    "hustle_team": """
        team_id bigint, season int, team_name string, games_played int, minutes_played double,
        contested_shots_2pt bigint, contested_shots_3pt bigint, deflections bigint,
        fetched_at timestamp_ntz""",
    "players": "id bigint, full_name string, first_name string, last_name string, is_active boolean",
    "teams": """
        id bigint, full_name string, abbreviation string, nickname string, city string, state_name string,
        year_founded int""",
    "manifest_lines": "source_id bigint, line_no int, line_text string",
    "season_archives": "url string, fetched_at timestamp_ntz, payload binary",
    "hustle_responses": """
        response_id bigint, source_id bigint, feed string, season_label string, fetched_at timestamp_ntz,
        body string""",
    "season_files": """
        file_id bigint, delivery_id bigint, file_name string, landed_at timestamp_ntz, body string""",
    "page_searches": "search_id bigint, session_id bigint, typed_at timestamp_ntz, search_text string",
    "page_selections": "selection_id bigint, picked_at timestamp_ntz, token string",
}

# Stored types that the Parquet reader can losslessly convert to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a table or file does not match its declared schema."""


def list_input_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the input tables present in ``data_dir``."""
    folder = Folder(spark, str(data_dir))
    return [name for name in SCHEMAS if folder.has(f"{name}.parquet")]


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, ignoring extra columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(_input_path(data_dir, name))


def input_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``url``, ``size`` and ``changed_at`` timestamp of an input table's files without opening them."""
    metadata_df = spark.read.load(_input_path(data_dir, name), "binaryFile").select(
        "_metadata.*"
    )
    return metadata_df.selectExpr(
        "file_path AS url", "file_size AS size", "file_modification_time AS changed_at"
    )


def read_input_files(
    spark: SparkSession, data_dir: str, name: str, uris: Sequence[str]
) -> DataFrame:
    """Validate and read a subset of a table's :func:`input_files` without opening the rest."""
    _validate_files(spark, data_dir, name, sorted(uris))
    return read_input(spark, data_dir, name).where(
        col("_metadata.file_path").isin(list(uris))
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A streaming file source accepts a folder or a glob, but not a single file. This glob matches either layout.
    return reader.parquet(f"{escape_glob_path(data_dir)}/{{{name}.parquet}}")


def validate_input(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise :class:`SchemaError` if a declared column is missing or has an incompatible type in any table file.

    Without this check, a scan would read a missing column as null and that file's rows would be silently dropped.
    Only the Parquet footers are read.
    """
    _validate_files(
        spark, data_dir, name, sorted(read_input(spark, data_dir, name).inputFiles())
    )


def _validate_files(
    spark: SparkSession, data_dir: str, name: str, uris: Sequence[str]
) -> None:
    declared = dict(column.split() for column in SCHEMAS[name].split(","))
    # Skip partition columns, which are encoded in the folder names rather than stored in the files.
    declared = {
        column: data_type
        for column, data_type in declared.items()
        if any(f"/{column}=" not in uri for uri in uris)
    }
    if reachable_by_arrow(Folder(spark, str(data_dir)).uri()):
        errors = inspect_files(spark, uris, partial(_footer_schema_errors, declared))
    else:
        errors = {
            uri: _schema_errors(
                declared, spark.read.parquet(escape_glob_path(unquote(uri))).dtypes
            )
            for uri in uris
        }
    if invalid_uris := [uri for uri in uris if errors[uri]]:
        raise SchemaError(
            f"In {invalid_uris[0]} ({len(invalid_uris)} of {len(uris)} files) of {name}: {errors[invalid_uris[0]]}."
        )


def inputs_digest(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> str:
    """Return a fingerprint that changes whenever a file in the given tables is added, removed or rewritten.

    Only file metadata is read. If PyArrow cannot list the file system, every call returns a new random value.
    """
    uri = Folder(spark, str(data_dir)).uri()
    if not reachable_by_arrow(uri):
        return uuid.uuid4().hex
    fs, root = resolve_arrow_path(uri)
    digest = hashlib.sha256()
    for table_info in fs.get_file_info(
        [f"{root}/{name}.parquet" for name in table_names]
    ):
        entries = (
            [table_info]
            if table_info.is_file
            else fs.get_file_info(FileSelector(table_info.path, recursive=True))
        )
        digest.update(
            repr(
                sorted(
                    (file.path, file.size, file.mtime_ns)
                    for file in entries
                    if file.is_file
                )
            ).encode()
        )
    return digest.hexdigest()


def _footer_schema_errors(declared: dict[str, str], file: pa.NativeFile) -> str:
    try:
        fields = [
            field for field in pq.read_schema(file) if field.name.lower() in declared
        ]
        return _schema_errors(
            declared,
            [
                (field.name, from_arrow_type(field.type).simpleString())
                for field in fields
            ],
        )
    except (pa.ArrowInvalid, TypeError) as error:
        return f"its schema cannot be read ({error})"


def _schema_errors(declared: dict[str, str], dtypes: Iterable[tuple[str, str]]) -> str:
    actual_types = {column.lower(): data_type for column, data_type in dtypes}
    errors = []
    for column, expected_type in declared.items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif actual_types[column] != expected_type and actual_types[
            column
        ] not in _COMPATIBLE_TYPES.get(expected_type, ()):
            errors.append(f"{column} is {actual_types[column]}, not {expected_type}")
    return "; ".join(errors)


def _input_path(data_dir: str, name: str) -> str:
    return f"{escape_glob_path(data_dir)}/{name}.parquet"
