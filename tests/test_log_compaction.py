"""Log compaction never requires a task to buffer all of its input events, or all duplicates of a hot key."""

import re

from tests.support import (
    assert_matches_sql,
    make_event,
    make_input_df,
    override_skew_threshold,
    get_physical_plan,
    write_inputs,
)
from themeloom.operators.event_log import compact_log
from themeloom.plans.event_log import membership_log_compact


def test_compaction_shuffles_once_before_aggregating(spark):
    log_df = make_input_df(
        spark,
        "membership_log",
        [make_event("AI", f"S{n % 20}", "01-02") for n in range(60)],
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|\w*Aggregate|Sort)",
        get_physical_plan(compact_log(log_df)),
        re.MULTILINE,
    )
    assert plan_nodes[0] == "Exchange" and plan_nodes.count("Exchange") == 1


def test_compaction_deduplicates_hot_keys_correctly(spark, tmp_path):
    log = [
        make_event(
            "AI",
            f"S{min(n % 200, 20)}",
            "01-02",
            ("ADD", "纳入")[n % 7 == 0],
            n / 1000,
            symbol_name=name,
        )
        for n, name in enumerate(["old", "new", None] * 200)
    ]
    data_dir = write_inputs(tmp_path, membership_log=log)
    with override_skew_threshold(spark, 50):
        assert_matches_sql(
            membership_log_compact(spark, data_dir), "membership_log_compact", data_dir
        )
