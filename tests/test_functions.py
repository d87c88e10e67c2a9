"""Tests that compare column expressions with Python reference implementations."""

import io
import math
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, inline, length, lit, transform

from shotlake.functions import labels, seasons, text
from shotlake.functions.common import row_hash
from shotlake.functions.hexgrid import hex_cell, hex_centre, neighbouring_cells
from shotlake.sources.archives import split_csv
from tests.plain_readers import csv_rows
from tests.support import make_df, collect_rows


@pytest.mark.parametrize("radius", [2, 4, 8])
def test_hex_cell_assigns_each_location_to_nearest_centre(spark, radius):
    locations_df = spark.range(561 * 500).selectExpr(
        "int(id % 561 - 280) AS loc_x", "int(id div 561 - 82) AS loc_y"
    )
    x, y, i, j = (
        column.to_numpy()
        for column in locations_df.withColumns(hex_cell(radius)).toArrow()
    )
    u = (x + 250) * 0.92 / (radius * math.sqrt(3))
    v = (y + 52) * 86 / (141 * radius)

    def squared_distance(column: np.ndarray, row: np.ndarray) -> np.ndarray:
        return (u - column - row % 2 / 2) ** 2 + (v - row) ** 2

    for di, dj in product([-1, 0, 1], repeat=2):
        assigned_dist = squared_distance(i, j)
        neighbour_dist = squared_distance(i + di, j + dj)
        assert (
            (assigned_dist < neighbour_dist).all()
            if di > 0
            else (assigned_dist <= neighbour_dist).all()
        )


@pytest.mark.parametrize("cell", [(0, 0), (5, 3), (-2, -1)])
def test_cell_has_six_equidistant_neighbours(spark, cell):
    cells_df = make_df(spark, [cell], "hex_i int, hex_j int").select(
        inline(neighbouring_cells(include_own=True))
    )
    centre, *neighbours = collect_rows(cells_df.select(*hex_centre().values()))
    assert len(set(neighbours)) == 6
    assert [math.dist(centre, neighbour) for neighbour in neighbours] == pytest.approx(
        [4 * math.sqrt(3)] * 6
    )


@pytest.mark.parametrize("digits", [1, 2])
def test_format_percent_rounds_half_up(spark, digits):
    ratios = [
        (1, 32),
        (201, 20_000),
        (1, 16),
        (2, 3),
        (0, 5),
        (7, 7),
        (-1, 32),
        (2**62, 2**63 - 1),
        (1, 10**9),
    ]
    ratios_df = make_df(
        spark, [*ratios, (1, 0), (None, 1)], "part bigint, whole bigint"
    )
    expected = [
        (Decimal(100 * part) / total).quantize(Decimal(10) ** -digits, ROUND_HALF_UP)
        for part, total in ratios
    ]
    actual = collect_rows(
        ratios_df.select(labels.format_percent("part", "whole", digits))
    )
    assert actual == [*((f"{value}%",) for value in expected), (None,), (None,)]


def test_fit_caption_preserves_negative_sign_and_propagates_nulls(spark):
    fits_df = make_df(
        spark,
        [(-0.001, 0.999), (None, 0.5), (0.0, None)],
        "slope double, r_squared double",
    )
    captions = collect_rows(fits_df.select(labels.fit_caption("slope", "r_squared")))
    assert captions == [("Slope: -0.00, R-squared: 1.00",), (None,), (None,)]


def test_season_labels_and_tokens_round_trip(spark):
    label = seasons.season_label(col("season"))
    token = seasons.season_token(col("season"))
    seasons_df = make_df(spark, [(1999,), (2008,)], "season int")
    assert collect_rows(
        seasons_df.select(
            label,
            seasons.parse_season_label(label),
            token,
            seasons.parse_season_token(token),
        )
    ) == [
        ("1999-00", 1999, "year-1999", 1999),
        ("2008-09", 2008, "year-2008", 2008),
    ]


def test_row_hash_distinguishes_null_positions(spark):
    pairs_df = make_df(spark, product([None, 0, 1], repeat=2), "a int, b int")
    assert pairs_df.select(row_hash(["a", "b"])).distinct().count() == 9


def test_csv_parsing_matches_stdlib_for_all_short_inputs(spark):
    bodies = [
        "".join(chars) for size in range(8) for chars in product('a,"\n\r', repeat=size)
    ]
    parsed = transform(text.split_csv_records(col("body")), text.csv_fields)
    for body, records in collect_rows(
        make_df(spark, zip(bodies), "body string").repartition(8).select("body", parsed)
    ):
        assert records == csv_rows(body), repr(body)


def test_very_long_records_do_not_cause_stack_overflow(spark):
    body = '"' + 'x""\n' * 200_000 + '",' + "y," * 200_000
    fields = text.csv_fields(text.split_csv_records(col("body"))[0])
    sizes_df = make_df(spark, [(body,)], "body string").select(
        array_size(fields), length(fields[0])
    )
    assert collect_rows(sizes_df) == [(200_002, 600_000)]


@settings(deadline=None, derandomize=True, max_examples=1000)
@given(st.text('aé,"\n\r', max_size=60), st.integers(1, 12))
def test_csv_chunks_repeat_header_and_preserve_all_records(body, chunk_bytes):
    chunks = [
        csv_rows(chunk.decode())
        for chunk in split_csv(io.BytesIO(body.encode()), chunk_bytes)
    ]
    assert all(chunk[:1] == csv_rows(body)[:1] for chunk in chunks)
    assert [record for chunk in chunks for record in chunk[1:]] == csv_rows(body)[1:]
    assert len(chunks) == 1 or all(len(chunk) > 1 for chunk in chunks)


def test_csv_chunk_size_is_bounded():
    chunks = list(split_csv(io.BytesIO(b"A,B\n" + b'1,"x\ny"\n' * 10_000), 1000))
    assert max(map(len, chunks)) < 2100


def test_ngrams_count_characters_and_not_bytes(spark):
    ngrams_df = spark.range(1).select(
        text.ngrams(lit("a🏀\na🏀"), 2), text.ngrams(lit("a"), 2)
    )
    assert collect_rows(ngrams_df) == [(["a🏀", "🏀\n", "\na"], [])]
