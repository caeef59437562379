"""Prepared inputs change a job's scans and shuffles without changing its results."""

import re
from collections import Counter
from contextlib import nullcontext

from tests.support import (
    assert_same_rows,
    crash_on_publish,
    day,
    make_event,
    override_skew_threshold,
    make_quote,
    recorded_plans,
    recorded_scans,
    collect_sorted_rows,
    run_jobs,
    run_sql,
    settings,
    write_inputs,
)
from themeloom.plans.index import concept_return_index, concept_return_index_asof
from themeloom.plans.prepared import PREPARED_INPUTS_SETTING, PreparedInputs

# Together, these jobs cover every access pattern for the holdings.
JOBS_ON_HOLDINGS = (
    *(
        "concept_return_index",
        "return_index_on_request",
        "index_incremental_update",
        "constituent_weights",
    ),
    *(
        "stock_concept_beta",
        "stock_factor_scores",
        "breakout_strategy_backtest",
        "stream_concept_returns",
    ),
)


def use_prepared_inputs(spark, base_dir):
    return settings(spark, {PREPARED_INPUTS_SETTING: f"{base_dir}/it's prepared"})


def test_jobs_match_sql_on_prepared_inputs_with_hot_keys(spark, awkward_dir, tmp_path):
    with use_prepared_inputs(spark, tmp_path), override_skew_threshold(spark, 100):
        holdings = PreparedInputs.of_session(spark, awkward_dir).holdings(
            None, None, "asof"
        )
        assert set(collect_sorted_rows(holdings.exposures.intervals, "is_common")) == {
            (False,),
            (True,),
        }
        results = run_jobs(spark, JOBS_ON_HOLDINGS, awkward_dir)
    for name, result in results.items():
        assert_same_rows(result.result(), run_sql(name, awkward_dir))


def test_second_period_avoids_raw_table_scans_and_shuffle_by_symbol(
    spark, awkward_dir, tmp_path
):
    period = {"start": day("03-04"), "end": day("09-30")}
    expected = concept_return_index(spark, awkward_dir, **period).toArrow()
    with use_prepared_inputs(spark, tmp_path):
        concept_return_index(spark, awkward_dir, end=day("01-31"))
        # The bucket count is fixed at write time, regardless of a later session's shuffle partition setting.
        with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
            with recorded_scans(spark) as scans, recorded_plans(spark) as plans:
                assert_same_rows(
                    concept_return_index(spark, awkward_dir, **period).toArrow(),
                    expected,
                )
    assert not re.search(r"(membership_log|stock_returns)\.parquet", "".join(scans))
    assert sum("Bucketed: true" in scan for scan in scans) == 2
    assert set(re.findall(r"hashpartitioning\((\w+)", "".join(plans))) == {"concept"}
    assert "BroadcastExchange" not in "".join(plans)


def test_prepared_table_is_rebuilt_on_source_change_and_recovers_from_crash(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "data", membership_log=[make_event("AI", "A", "01-02")]
    )

    def run_index(*pct_changes, crash=False):
        write_inputs(
            tmp_path / "new",
            stock_returns=[
                make_quote("01-03", "A", pct_chg) for pct_chg in pct_changes
            ],
        )
        (tmp_path / "data/stock_returns.parquet").write_bytes(
            (tmp_path / "new/stock_returns.parquet").read_bytes()
        )
        with use_prepared_inputs(spark, tmp_path), (
            crash_on_publish("returns/version=") if crash else nullcontext()
        ):
            return collect_sorted_rows(
                concept_return_index_asof(spark, data_dir), "weighted_return"
            )

    assert run_index() == []
    assert run_index(1.0) == [(1.0,)]
    run_index(1.0, 5.0, crash=True)
    assert run_index(1.0, 5.0) == [(3.0,)]
    version_counts = Counter(
        version.parent.name for version in tmp_path.glob("*/prepared_*/version=*")
    )
    assert version_counts == {"prepared_membership_log": 1, "prepared_stock_returns": 3}
