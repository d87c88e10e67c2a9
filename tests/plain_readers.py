"""Reference readers that parse the raw sources with the standard library, used to validate the Spark readers."""

import csv
import io
import json
import lzma
import re
import tarfile
from collections.abc import Iterator

from tests.support import read_table_records

NUMBER_BITS = {
    "LOC_X": 32,
    "LOC_Y": 32,
    "SHOT_MADE_FLAG": 32,
    "SHOT_ATTEMPTED_FLAG": 32,
    "PLAYER_ID": 64,
    "TEAM_ID": 64,
}
SEASONS = range(2014, 2025)


def csv_rows(body: str | None) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(body or "", newline="")) if row]


def csv_records(body: str | None) -> list[dict]:
    """Parse CSV text into dicts keyed by column name. For duplicate names, the first column is used."""
    header, *rows = csv_rows(body) or [[]]
    padded_rows = (row + [""] * len(header) for row in rows)
    return [
        {name: row[header.index(name)] or None for name in header}
        for row in padded_rows
    ]


def number(
    text: str | None, bits: int, pattern: str = r"(-?[0-9]+)(\.[0-9]+)?"
) -> int | None:
    match = re.fullmatch(pattern, text or "")
    return (
        int(match[1])
        if match and -(2 ** (bits - 1)) <= int(match[1]) < 2 ** (bits - 1)
        else None
    )


def parse_valid_shots(body: str | None, season: int) -> Iterator[tuple[tuple, tuple]]:
    """Yield the key and location columns of each valid record."""
    for record in csv_records(body):
        numeric_values = [
            number(record.get(name), bits) for name, bits in NUMBER_BITS.items()
        ]
        if "SHOT_TYPE" in record and None not in numeric_values:
            key = number(record.get("GAME_ID"), 64), number(
                record.get("GAME_EVENT_ID"), 32
            )
            yield key, (*numeric_values, season, record["SHOT_TYPE"])


def season_files(data_dir: str) -> list[dict]:
    """Return the files for the analysed seasons, ordered by landing time."""
    seasons = {f"shotdetail_{season}.csv": season for season in SEASONS}
    files = sorted(
        read_table_records(data_dir, "season_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    )
    return [
        {**file, "season": seasons[file["file_name"]]}
        for file in files
        if file["file_name"] in seasons
    ]


def listed_archives(
    data_dir: str, names
) -> Iterator[tuple[int, str, str, str, bytes | None]]:
    """Yield the source ID, name, URL, status and member content of each manifest archive named in ``names``."""
    payloads = {
        row["url"]: row["payload"]
        for row in read_table_records(data_dir, "season_archives")
    }
    urls = {}
    for line in sorted(
        read_table_records(data_dir, "manifest_lines"), key=lambda line: line["line_no"]
    ):
        name, separator, url = (line["line_text"] or "").partition("=")
        if separator and name in names:
            urls[line["source_id"], name] = url
    for (source_id, name), url in urls.items():
        yield source_id, name, url, *(
            _extract_member(payloads[url], name)
            if url in payloads
            else ("not_found", None)
        )


def archived_shots(data_dir: str) -> list[tuple]:
    seasons = {f"shotdetail_{season}": season for season in SEASONS}
    return [
        (source_id, *values)
        for source_id, name, _, _, member in listed_archives(data_dir, seasons)
        for _, values in parse_valid_shots((member or b"").decode(), seasons[name])
    ]


def reply_counts(data_dir: str) -> list[tuple]:
    seasons = {f"{season}-{season - 1999}": season for season in SEASONS}
    responses = sorted(
        read_table_records(data_dir, "hustle_responses"),
        key=lambda r: (r["fetched_at"], r["response_id"]),
    )
    latest_rows = {}
    for response in responses:
        if (
            response["feed"] not in ("player", "team")
            or response["season_label"] not in seasons
        ):
            continue
        try:
            result_set = json.loads(response["body"])["resultSets"][0]
            indices = [
                result_set["headers"].index(name)
                for name in (f"{response['feed'].upper()}_ID", "CONTESTED_SHOTS_3PT")
            ]
        except (TypeError, ValueError, LookupError):
            continue
        if isinstance(result_set.get("rowSet"), list):
            rows = [
                [_json_integer(row, index) for index in indices]
                for row in result_set["rowSet"]
            ]
            latest_rows[
                response["source_id"],
                response["feed"],
                seasons[response["season_label"]],
            ] = rows
    return [
        (source_id, feed, entity_id, season, count)
        for (source_id, feed, season), rows in latest_rows.items()
        for entity_id, count in rows
    ]


def _json_integer(row, index: int) -> int | None:
    value = row[index] if isinstance(row, list) and index < len(row) else None
    return number(str(value), 64) if type(value) is int else None


def _extract_member(payload: bytes | None, name: str) -> tuple[str, bytes | None]:
    try:
        tar = tarfile.open(
            fileobj=io.BytesIO(lzma.decompress(payload or b"", lzma.FORMAT_XZ))
        )
        members = {member.name: tar.extractfile(member).read() for member in tar}
    except (lzma.LZMAError, tarfile.TarError):
        return "corrupt", None
    return (
        ("extracted", members[f"{name}.csv"])
        if f"{name}.csv" in members
        else ("no_member", None)
    )
