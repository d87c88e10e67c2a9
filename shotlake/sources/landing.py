"""Read raw landing files into the input table schemas.

Files from multiple sources are partitioned into ``source_id=N`` subfolders. Files outside these default to source 0.
Folders with many files are listed and read on the executors by :mod:`~shotlake.sources.listing`.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    to_timestamp_ntz,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from shotlake.functions.seasons import (
    ANALYSED_SEASONS,
    SHOT_DATASET,
    parse_season_from_file_name,
)
from shotlake.sources.archives import csv_chunks
from shotlake.sources.csv_files import read_listed_shot_files, read_shot_files
from shotlake.sources.csv_splits import SPLIT_BYTES
from shotlake.sources.filesystem import Folder, escape_glob_path, reachable_by_arrow
from shotlake.sources.formats import read_csv_header, read_table
from shotlake.sources.listing import has_many_files, list_files, with_contents
from shotlake.sources.manifest import ArchiveRequest

_ARCHIVE_SUFFIX = ".tar.xz"
_TASKS_PER_CORE = 2


def read_manifests(
    spark: SparkSession, folder: str, file_name: str = "manifest.txt"
) -> DataFrame:
    """Read each source's manifest file as ``manifest_lines`` rows."""
    lines = split(
        regexp_replace(col("payload").cast("string"), r"\r?\n\z", ""), r"\r?\n"
    )
    lines_df = _files(spark, folder, file_name).select(
        "source_id", posexplode(lines).alias("at", "line_text")
    )
    return lines_df.select("source_id", (col("at") + 1).alias("line_no"), "line_text")


def read_archives(
    spark: SparkSession, folder: str, request: ArchiveRequest
) -> DataFrame:
    """Extract the CSV data from the requested ``{name}.tar.xz`` files, in the format returned by ``csv_chunks``.

    Each archive is streamed, so task memory does not grow with its size. With fewer archives than cores, the chunks
    are repartitioned across all cores. If PyArrow does not support the file system, Spark loads each archive into
    memory instead, which limits it to 2 GB.
    """
    file_names = [
        f"{archive['name']}{_ARCHIVE_SUFFIX}" for archive in request.archives()
    ]
    if has_many_files(spark, folder):
        listing_df = list_files(spark, folder, _build_glob_pattern(file_names))
    else:
        listing_df = spark.createDataFrame(
            pa.table(
                {"url": pa.array(_find_files(spark, folder, file_names), pa.string())}
            )
        )
    num_files = listing_df.count()
    num_cores = spark.sparkContext.defaultParallelism
    if reachable_by_arrow(Folder(spark, str(folder)).uri()):
        files_df = listing_df.repartition(
            max(1, min(num_files, _TASKS_PER_CORE * num_cores))
        ).selectExpr("url", "url AS path")
    else:
        files_df = _files(spark, folder, _build_glob_pattern(file_names)).select(
            "url", "payload"
        )
    archive_name = substring_index(substring_index("url", "/", -1), _ARCHIVE_SUFFIX, 1)
    metadata_cols = {
        "source_id": _extract_source_id("url"),
        "name": archive_name,
        "found": lit(True),
    }
    chunks_df = csv_chunks(
        files_df.withColumns(metadata_cols).join(request.table(spark), "name")
    )
    return (
        chunks_df.repartition(num_cores, "url", "chunk_no")
        if num_files < num_cores
        else chunks_df
    )


def read_season_files(
    spark: SparkSession,
    folder: str,
    seasons: Sequence[int] = ANALYSED_SEASONS,
    require_all: bool = True,
    quoted_line_breaks: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read and validate the ``shotdetail_{year}.csv`` records, in the format returned by ``read_shot_files``.

    With ``require_all``, a missing season file raises ``FileNotFoundError``. ``quoted_line_breaks=False`` is best
    for a few large files, because it always uses Spark's built-in reader and driver-side file listing.
    """
    season_by_file = {f"{SHOT_DATASET}_{season}.csv": season for season in seasons}
    file_name = substring_index("url", "/", -1)
    if quoted_line_breaks and has_many_files(spark, folder):
        files_df = list_files(spark, folder, _build_glob_pattern(season_by_file))
        found_names = {
            name for (name,) in files_df.select(file_name).distinct().collect()
        }
        read_fn = partial(read_listed_shot_files, files_df, split_bytes)
    else:
        uris = _find_files(spark, folder, season_by_file)
        found_names = {uri.rpartition("/")[2] for uri in uris}
        read_fn = partial(read_shot_files, spark, uris, quoted_line_breaks, split_bytes)
    if require_all and (
        missing_seasons := set(seasons) - {season_by_file[name] for name in found_names}
    ):
        raise FileNotFoundError(
            f"{folder} has no file for the seasons {sorted(missing_seasons)}."
        )
    return read_fn().withColumns(
        {
            "source_id": _extract_source_id("url"),
            "season": parse_season_from_file_name(file_name),
        }
    )


def read_hustle_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Files named like ``player_2014-15.json`` or ``team_2014-15.json`` as rows of ``hustle_responses``.

    A reply counts as fetched when its file was last changed. A name may instead give the time in UTC and
    an id, which lets several replies to one request lie side by side: ``team_2014-15@20250211T093000.5@7.json``.
    """
    pattern = r"^(?:(.*)_)?(.*?)(?:@([0-9]{8}T[0-9.]+)@(-?[0-9]+))?\.json\z"
    feed, season_label, timestamp, response_id = (
        regexp_extract("file_name", pattern, group) for group in range(1, 5)
    )
    parsed_timestamp = to_timestamp_ntz(
        nullif(timestamp, lit("")), lit("yyyyMMdd'T'HHmmss[.SSSSSS]")
    )
    return _files(spark, folder, "*.json").select(
        coalesce(response_id.try_cast("long"), xxhash64("url")).alias("response_id"),
        "source_id",
        feed.alias("feed"),
        season_label.alias("season_label"),
        coalesce(parsed_timestamp, "fetched_at").alias("fetched_at"),
        col("payload").cast("string").alias("body"),
    )


def read_reference_data(
    spark: SparkSession, source: str | Sequence[Mapping], file_format: str = "csv"
) -> DataFrame:
    """Load player or team reference data from in-memory records or from CSV or JSON files, keeping all columns."""
    if not isinstance(source, str):
        reference_df = spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(source))
        )
    elif file_format == "csv":
        string_schema = StructType(
            [
                StructField(name, StringType())
                for name in read_csv_header(spark, escape_glob_path(source))
            ]
        )
        reference_df = read_table(spark, escape_glob_path(source), string_schema, "csv")
    else:
        reference_df = spark.read.load(escape_glob_path(source), file_format)
    return reference_df.withColumn("id", col("id").cast("long"))


def _extract_source_id(path: str) -> Column:
    return zeroifnull(
        nullif(regexp_extract(path, r"/source_id=(-?[0-9]+)/", 1), lit("")).cast("long")
    )


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read the non-empty files whose names match the glob pattern."""
    if has_many_files(spark, folder):
        files_df = with_contents(list_files(spark, folder, pattern).filter("size > 0"))
        files_df = files_df.withColumnsRenamed(
            {"changed_at": "modificationTime", "payload": "content"}
        )
    else:
        files_df = spark.read.load(
            escape_glob_path(folder),
            "binaryFile",
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )
    local_time = col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        _extract_source_id("path").alias("source_id"),
        col("path").alias("url"),
        substring_index("path", "/", -1).alias("file_name"),
        convert_timezone(None, lit("UTC"), local_time).alias("fetched_at"),
        col("content").alias("payload"),
    )


def _build_glob_pattern(names: Collection[str]) -> str:
    return f"{{{','.join(names)}}}"


def _find_files(spark: SparkSession, folder: str, names: Collection[str]) -> list[str]:
    """Recursively list the URIs of files with the given names, including empty files, without opening them."""
    listing_df = spark.read.text(
        escape_glob_path(folder),
        pathGlobFilter=_build_glob_pattern(names),
        recursiveFileLookup=True,
    )
    return [uri for uri in listing_df.inputFiles() if uri.rpartition("/")[2] in names]
