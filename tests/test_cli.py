"""Tests for the CLI, run with the shared test SparkSession."""

import pytest

from shotlake import Store, cli
from shotlake.jobs import JOBS
from tests import small_league
from tests.support import get_file_mtimes


@pytest.fixture
def shotlake(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_job(shotlake):
    assert [line.split()[0] for line in shotlake("list").splitlines()] == list(JOBS)


def test_build_files_search_and_charts_end_to_end(shotlake, tmp_path):
    shotlake(
        "build-files",
        small_league.write_league_files(tmp_path / "in"),
        "--out",
        tmp_path / "out",
        "--seasons",
        "2014:2015",
    )
    assert "Beta Seals" in shotlake("search", "sea", "--tables", tmp_path / "out")
    assert "Slope: 0.72, R-squared: 0.84" in shotlake(
        "charts", "--tables", tmp_path / "out"
    )
    assert "Slope: 0.33, R-squared: 1.00" in shotlake(
        "charts", "1", "--tables", tmp_path / "out"
    )


def test_read_only_job_result_can_be_saved_as_table(spark, shotlake, tmp_path):
    assert "2015" in shotlake(
        "run",
        "season_trend",
        "--data",
        small_league.write_league_tables(tmp_path),
        "--out",
        tmp_path,
    )
    assert Store(spark, tmp_path).table("season_trend").read().count() == 2


def test_fetch_builds_request_from_flags(shotlake, lakes, tmp_path):
    request_flags = [
        "--datasets",
        "shotdetail",
        "--seasons",
        "2020",
        "--season-type",
        "all",
        "--league",
        "WNBA",
    ]
    shotlake(
        "fetch",
        "--data",
        lakes["awkward"],
        "--out",
        tmp_path,
        "--unpack",
        *request_flags
    )
    assert list(get_file_mtimes(tmp_path / "csv")) == [
        "source_id=2/wnba_shotdetail_po_2020.csv"
    ]


@pytest.mark.parametrize(
    ("flags", "message"),
    [(["--refresh"], "does not take --refresh"), ([], "lacks the tables")],
)
def test_invalid_arguments_exit_with_error_message(
    shotlake, tmp_path, capsys, flags, message
):
    with pytest.raises(SystemExit):
        shotlake("run", "season_trend", "--data", tmp_path, *flags)
    assert message in capsys.readouterr().err
