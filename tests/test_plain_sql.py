"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest

from keepbook import plain_sql
from keepbook.cli import discover_jobs
from keepbook.plans.scores import publish_scored_table
from keepbook.sources.schemas import TABLE_SPECS
from tests.comparing import (
    LARGE_DATA_CONF,
    validate_and_collect,
    assert_same_rows,
    physical_plan,
    records,
    run_named_query,
)
from tests.rows import read_rows, write_tables

JOBS = discover_jobs()

# nightly_refresh trains a model, so its reference SQL comparison lives with its other tests.
JOBS_WITH_SQL = sorted(set(JOBS) & set(plain_sql.names()) - {"nightly_refresh"})
SCORE_DEPENDENT_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if "scored_source" in signature(JOBS[name]).parameters
]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the rows and physical plan of each selected job and dataset.

    Jobs run concurrently because a single job leaves most cores idle. The edge-case dataset
    uses the large-data config, so its plans distribute the rows across many tasks.
    """
    large_data_session = spark.newSession()
    for setting in LARGE_DATA_CONF.items():
        large_data_session.conf.set(*setting)

    def run_job(name: str, tables: str, data_dir: str) -> tuple[list[dict], str]:
        result_df = JOBS[name](
            large_data_session if tables == "odd_dir" else spark, data_dir
        )
        return validate_and_collect(name, result_df), physical_plan(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_a_job_returns_what_its_statement_does
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_job, *case, request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def published_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Copy the edge-case dataset, replacing external model scores with their published table."""
    other_tables = {
        name: read_rows(odd_dir, name) for name in TABLE_SPECS if name != "model_scores"
    }
    output_dir = write_tables(tmp_path_factory.mktemp("published"), **other_tables)
    publish_scored_table(spark, odd_dir, output_dir)
    return output_dir


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_a_job_returns_what_its_statement_does(request, results, name, tables):
    rows, plan = results[name, tables].result()
    assert_same_rows(rows, run_named_query(request.getfixturevalue(tables), name))
    assert not re.search("Cartesian|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("name", SCORE_DEPENDENT_JOBS)
def test_job_with_published_scores_matches_reference_sql(
    spark, odd_dir, published_dir, name
):
    result_df = JOBS[name](spark, published_dir, scored_source=published_dir)
    assert_same_rows(records(result_df), run_named_query(odd_dir, name))
