"""Test helpers for building small inputs and comparing results. All generated rows are synthetic."""

import importlib
import importlib.util
import io
import lzma
import math
import os
import tarfile
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shotlake.jobs import JOBS
from shotlake.lake_sql import WITH_VIEWS
from shotlake.sources.formats import write_table
from shotlake.sources.inputs import SCHEMAS

TWO, THREE = "2PT Field Goal", "3PT Field Goal"
SHOT_HEADER = "GAME_ID,GAME_EVENT_ID,LOC_X,LOC_Y,SHOT_MADE_FLAG,SHOT_ATTEMPTED_FLAG,PLAYER_ID,TEAM_ID,SHOT_TYPE"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows: Iterable[dict | Sequence], ddl: str) -> pa.Table:
    """Build an Arrow table from dicts or sequences in column order. Missing values are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, ddl.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame whose schema is given as a DDL string or an input table name."""
    return spark.createDataFrame(arrow_table(rows, SCHEMAS.get(ddl, ddl)))


def land(folder: Path | str, table_name: str, rows: Iterable[dict | Sequence]) -> None:
    """Append rows to an input table as a single Parquet file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_lake(folder: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write all input tables and return the data directory. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        land(folder, table_name, tables.get(table_name, []))
    return str(folder)


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_shot(event_id: int = 1, **overrides) -> dict:
    """Build a shot record with optional overrides. Defaults to a made three-pointer from the top of the arc."""
    return {
        "game_id": 1,
        "game_event_id": event_id,
        "season": 2015,
        "game_date": date(2015, 11, 2),
        "player_id": 1,
        "team_id": 100,
        "action_type": "Jump Shot",
        "shot_type": THREE,
        "loc_x": 0,
        "loc_y": 260,
        "shot_attempted_flag": 1,
        "shot_made_flag": 1,
        "landed_at": datetime(2015, 11, 3, 6),
        **overrides,
    }


def shot_csv(*records: str) -> str:
    return "\n".join([SHOT_HEADER, *records]) + "\n"


def make_tar(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, text in members.items():
            content = text.encode() if isinstance(text, str) else text
            member = tarfile.TarInfo(name)
            member.size = len(content)
            tar.addfile(member, io.BytesIO(content))
    return buffer.getvalue()


def make_archive(members: dict[str, str | bytes]) -> bytes:
    return lzma.compress(make_tar(members))


def get_job_sql(job_name: str) -> str | None:
    """Return the reference SQL from the job's companion module, if any."""
    module = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job_name.upper(), None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def query_views(data_dir: str, query: str) -> list[tuple]:
    """Run a SELECT against the lake's SQL views and return the rows."""
    return collect_rows(run_sql(data_dir, f"{WITH_VIEWS} {query}"))


def collect_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, counting duplicates and ignoring order. Floats may differ by ``tolerance``."""

    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                round(value + math.pi, 6) if isinstance(value, float) else value,
            )
            for value in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual, expected = Counter(collect_rows(actual)), Counter(collect_rows(expected))
    unexpected, missing = (
        sorted(diff.elements(), key=sort_key)
        for diff in (actual - expected, expected - actual)
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for left, right in zip(unexpected, missing):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, keyed by relative path."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Inject a failure just before a write to a path containing ``table`` commits, and expect the job to raise it."""

    def write_and_fail(df: DataFrame, path: str, *layout_args) -> None:
        write_table(df, path, *layout_args)
        if f"/{table}" in path:
            Path(path, "_SUCCESS").unlink()
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr("shotlake.sources.tables.write_table", write_and_fail)
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files so that readers fail on them, preserving size and modification time."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def rewrite_files(zero_fill: bool) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(bytes(len(content)) if zero_fill else content)
            os.utime(file, ns=(mtime_ns, mtime_ns))

    rewrite_files(True)
    try:
        yield
    finally:
        rewrite_files(False)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
