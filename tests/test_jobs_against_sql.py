"""Test that each job with a reference SQL query matches DuckDB's result for that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shotlake.jobs import JOBS
from tests.support import assert_matches_sql, get_job_sql

JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]

# Jobs whose execution plan changes on large inputs: multiple partitions, or a shuffle instead of a broadcast.
SIZE_DEPENDENT_JOBS = [
    "build_player_directory",
    "frequent_shot_spots",
    "indexed_search_suggestions",
    "player_team_stints",
    "publish_selection_reports",
    "rolling_three_point_form",
    "search_suggestions",
    "selection_scatter_charts",
    "shot_making_over_expected",
    "three_point_leaders",
]


def compare(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_job_sql(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, lakes) -> dict[tuple[str, str], Future]:
    """Return a future per selected comparison. They run concurrently because one small job leaves most cores idle."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    cases = [(lakes[params["data_dir"]], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(compare, spark, *case) for case in cases}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, data_dir, name):
    comparisons[data_dir, name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_result_does_not_depend_on_partitioning(spark, lakes, many_partitions, name):
    compare(spark, lakes["awkward"], name)
