"""Tests for the playoff vs. regular season comparison, checked against a standard-library reference implementation."""

from collections import defaultdict

from shotlake import Store
from shotlake.operators.screening import accepted, quarantined
from shotlake.plans.ingest import compare_playoff_shooting
from tests import plain_readers as plain
from tests.support import (
    THREE,
    TWO,
    make_archive,
    assert_same_rows,
    get_file_mtimes,
    shot_csv,
    write_lake,
)


def reference_comparison(data_dir: str) -> list[tuple]:
    archive_metadata = {
        f"{prefix}shotdetail_{infix}{season}": (league, season, phase)
        for league, prefix in (("default", ""), ("wnba", "wnba_"))
        for phase, infix in enumerate(("", "po_"))
        for season in range(1996, 2025)
    }
    totals = defaultdict(lambda: [(0, 0, 0), (0, 0, 0)])
    for source_id, name, _, _, csv_bytes in plain.listed_archives(
        data_dir, archive_metadata
    ):
        league, season, phase = archive_metadata[name]
        for _, (
            _,
            _,
            made,
            attempted,
            player_id,
            team_id,
            _,
            shot_type,
        ) in plain.parse_valid_shots((csv_bytes or b"").decode(), season):
            increments = (1, made, attempted) if shot_type == THREE else (1, 0, 0)
            for entity in ("player", player_id), ("team", team_id):
                phase_totals = totals[source_id, league, season, *entity]
                phase_totals[phase] = tuple(
                    map(sum, zip(phase_totals[phase], increments))
                )
    rows = []
    for key, (regular, playoff) in totals.items():
        regular_pct, playoff_pct = (
            made / attempted if attempted else None
            for _, made, attempted in (regular, playoff)
        )
        rows.append(
            (
                *key,
                *regular,
                regular_pct,
                *playoff,
                playoff_pct,
                (
                    None
                    if None in (regular_pct, playoff_pct)
                    else playoff_pct - regular_pct
                ),
            )
        )
    return rows


def test_comparison_matches_reference_implementation(spark, data_dir):
    assert_same_rows(
        compare_playoff_shooting(spark, data_dir), reference_comparison(data_dir)
    )


def test_shots_quarantine_and_comparison_are_written_idempotently(spark, tmp_path):
    # The archives are synthetic, including the malformed record and the corrupt payload.
    made_three = f"1,1,0,260,1,1,7,100,{THREE}"
    missed_three = f"1,2,0,260,0,1,7,100,{THREE}"
    made_two = f"1,3,0,0,1,1,7,100,{TWO}"
    csv_bodies = {
        "shotdetail_1996": shot_csv(made_three, missed_three, made_two),
        "shotdetail_po_1996": shot_csv(
            made_three, made_three, f"1,4,n/a,0,1,1,7,100,{THREE}"
        ),
        "wnba_shotdetail_po_1996": shot_csv(made_two),
        "shotdetail_1995": shot_csv(made_three),
    }
    payloads = {
        name: make_archive({f"{name}.csv": body}) for name, body in csv_bodies.items()
    }
    payloads["wnba_shotdetail_1996"] = b"not an archive"
    data_dir = write_lake(
        tmp_path / "data",
        manifest_lines=[
            {"source_id": 1, "line_no": line_no, "line_text": f"{name}={name}"}
            for line_no, name in enumerate([*payloads, "shotdetail_1997"])
        ],
        season_archives=[
            {"url": name, "payload": payload} for name, payload in payloads.items()
        ],
    )
    output_dir = tmp_path / "out"
    store = Store(spark, output_dir)
    result_df = compare_playoff_shooting(spark, data_dir, output_dir)
    assert_same_rows(
        result_df.filter("entity_type = 'player'"),
        [
            (1, "default", 1996, "player", 7, 3, 1, 2, 0.5, 2, 2, 2, 1.0, 0.5),
            (1, "wnba", 1996, "player", 7, 0, 0, 0, None, 1, 0, 0, None, None),
        ],
    )
    assert_same_rows(store.table("playoff_comparison").read(), result_df)
    records_df = store.table("phase_shots").read()
    assert_same_rows(
        accepted(records_df).groupBy("league", "phase", "season").count(),
        [
            ("default", "regular", 1996, 3),
            ("default", "playoff", 1996, 2),
            ("wnba", "playoff", 1996, 1),
        ],
    )
    assert dict(quarantined(records_df).select("name", "reason").collect()) == {
        "shotdetail_po_1996": "no number in loc_x",
        "wnba_shotdetail_1996": "corrupt",
        "shotdetail_1997": "not_found",
    }

    mtimes_before = get_file_mtimes(output_dir)
    compare_playoff_shooting(spark, data_dir, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before
    filtered_df = compare_playoff_shooting(
        spark, data_dir, output_dir, seasons=[1995, 1996], leagues=["default"]
    )
    assert_same_rows(
        filtered_df.select("league", "season").distinct(),
        [("default", 1995), ("default", 1996)],
    )
