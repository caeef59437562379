"""Validate every job with an exact result against its reference SQL query."""

import pytest

from tests.support import assert_same_rows, override_skew_threshold, run_jobs, run_sql
from themeloom.jobs import JOBS
from themeloom.plain_sql import has_plain_sql

EXACT_JOBS = [name for name in JOBS if has_plain_sql(name)]
# Value at risk needs more trading days than the edge-case dataset has; test_portfolios covers it with a longer history.
SHORT_MARKET_JOBS = [name for name in EXACT_JOBS if name != "concept_value_at_risk"]


@pytest.fixture(scope="module")
def sample_results(spark, data_root):
    return run_jobs(spark, EXACT_JOBS, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir):
    with override_skew_threshold(spark, 20):
        return run_jobs(spark, SHORT_MARKET_JOBS, awkward_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_sample_data(sample_results, data_root, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(name, f"{data_root}/sf0.001")
    )


@pytest.mark.parametrize("name", SHORT_MARKET_JOBS)
def test_matches_sql_on_edge_case_data_with_hot_keys(
    awkward_results, awkward_dir, name
):
    expected = run_sql(name, awkward_dir)
    assert len(expected) > 0
    assert_same_rows(awkward_results[name].result(), expected)
