"""A full refresh computes intermediate results shared by its stages only once."""

from tests.support import (
    assert_matches_sql,
    make_event,
    override_skew_threshold,
    make_quote,
    recorded_scans,
    write_inputs,
)
from themeloom.plans.refresh import full_refresh_run


def test_full_refresh_merges_log_and_packs_returns_once_despite_skew(spark, tmp_path):
    log = [make_event("market", f"S{n}", "01-03") for n in range(30)]
    log += [
        make_event("AI", "S1", "01-03"),
        make_event("undated", "S1", None),
        make_event("later", "S1", "2024-01-05"),
    ]
    returns = [
        make_quote(trade_date, f"S{n}", n / 4)
        for n in range(30)
        for trade_date in ("01-03", "01-04")
    ]
    data_dir = write_inputs(tmp_path, membership_log=log, stock_returns=returns)
    with override_skew_threshold(spark, 100), recorded_scans(spark) as scans:
        result_df = full_refresh_run(spark, data_dir)
    assert_matches_sql(result_df, "full_refresh_run", data_dir)
    assert (
        len(
            [
                scan
                for scan in scans
                if "membership_log/load=" in scan and "event_date" in scan
            ]
        )
        == 1
    )
    assert len([scan for scan in scans if "stock_returns" in scan]) == 2
