"""Tests that jobs match their SQL definitions and handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickweave.cli import discover_jobs
from clickweave.definitions import get_sql_definition, has_sql_definition
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
JOBS_REQUIRING_OTHER_INPUT = (
    "build_stored_models",
    "combine_properties",
    "erase_members",
    "load_property_shards",
    "load_source_categories",
    "merge_session_facts",
)
CASES = [
    (name, dir_fixture)
    for name in JOBS
    if has_sql_definition(name)
    for dir_fixture in ("medium_dir", "messy_dir")
]
CASES += [
    (name, "empty_dir") for name in JOBS if name not in JOBS_REQUIRING_OTHER_INPUT
]


def _assert_job_matches_definition(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    if has_sql_definition(name):
        assert_matches_sql(result_df, get_sql_definition(name), data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently, since query planning dominates job runtime on small tables."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dir_fixture): pool.submit(
            _assert_job_matches_definition,
            spark,
            name,
            request.getfixturevalue(dir_fixture),
        )
        for name, dir_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_job_returns_expected_rows(checks, name, tables):
    checks[name, tables].result()
