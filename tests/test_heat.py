"""Tests for heat bands, signals and date ranges against hand-computed results."""

from datetime import timedelta

import pytest

from tests.support import (
    day,
    make_input_df,
    override_skew_threshold,
    collect_sorted_rows,
    write_inputs,
)
from themeloom.operators import heat
from themeloom.operators.heat import BollingerBand, HeatSeries
from themeloom.plans.heat import (
    concept_heat_index,
    heat_index_on_request,
    heat_range_filter,
)
from themeloom.sources.warehouse import Warehouse

BASELINE_HEAT = [10, 12] * 10
SERIES = {
    "cross": [*BASELINE_HEAT, 30, 40],
    "flat": [*[10] * 20, 30, 40],
    "flat fraction": [*[0.1] * 20, 30, 40],
    "early": [*BASELINE_HEAT[:19], 30, 30, 40],
    "gap": [*BASELINE_HEAT[:4], "", *BASELINE_HEAT[5:], 30, 40],
}


def make_observations(concept_id, heat_values, levels=None):
    return [
        {
            "concept_id": concept_id,
            "obs_date": f"{day('01-01') + timedelta(n)}",
            "val1": f"{value}",
            "val2": level,
        }
        for n, (value, level) in enumerate(
            zip(heat_values, levels or [""] * len(heat_values))
        )
    ]


@pytest.fixture(scope="module")
def raw(spark):
    return make_input_df(
        spark,
        "raw_heat",
        [row for name in SERIES for row in make_observations(name, SERIES[name])],
    )


@pytest.mark.parametrize("hot_key_rows", [1000, 5])
def test_signal_requires_full_window_and_crossing_from_strictly_below_band(
    spark, raw, hot_key_rows
):
    with override_skew_threshold(spark, hot_key_rows):
        signals_df = heat.compute_signals(HeatSeries.of(raw), BollingerBand()).filter(
            "signal IS DISTINCT FROM 0"
        )
        assert collect_sorted_rows(signals_df, "concept_id", "point_no", "signal") == [
            ("cross", 21, 1)
        ]


def test_band_uses_sample_stddev_and_is_exact_on_constant_series(raw):
    bands_df = heat.with_rolling_band(HeatSeries.of(raw), BollingerBand())
    rows = collect_sorted_rows(bands_df, "concept_id", "trade_date", "upper_band")
    last_four = {
        name: [upper for concept_id, _, upper in rows if concept_id == name][-4:]
        for name in SERIES
    }
    assert last_four["cross"] == pytest.approx([None, 13.051957, 20.705715, 28.650884])
    assert last_four["early"] == pytest.approx([None, 20.651541, 24.757043, 31.234549])
    assert last_four["gap"] == [None] * 4
    assert last_four["flat fraction"][1] == 0.1


def test_forward_fills_index_levels_within_each_concept(spark):
    rows = make_observations(
        "a", [1] * 5, ["", "100.5", "", None, "101"]
    ) + make_observations("b", [1])
    filled_df = heat.forward_fill(HeatSeries.of(make_input_df(spark, "raw_heat", rows)))
    levels = [
        level for _, level in collect_sorted_rows(filled_df, "seq", "concept_index")
    ]
    assert levels == [None, 100.5, 100.5, 100.5, 101.0, None]


def test_each_date_range_format_selects_expected_days(spark, tmp_path):
    expected_counts = {
        "all": 90,
        "1year": 90,
        "1month": 31,
        "1week": 7,
        None: 7,
        "2023-02-01~2023-2-10": 10,
        "real": 1,
    }
    data_dir = write_inputs(
        tmp_path,
        raw_heat=make_observations("1", [5] * 90),
        concept_catalog=[{"concept_id": "1", "concept": "AI"}],
        heat_requests=[
            {"concept": "AI", "date_range": date_range, "as_of": day("03-31")}
            for date_range in expected_counts
        ],
    )
    actual_counts = collect_sorted_rows(
        heat_range_filter(spark, data_dir), "request_id", "n_rows"
    )
    assert [n_rows for _, n_rows in actual_counts] == list(expected_counts.values())
    assert (
        heat_index_on_request(
            spark, data_dir, concept="AI", date_range="2week", as_of=day("02-01")
        ).count()
        == 14
    )


def test_returns_requested_concepts_and_quarantines_unknown_names_and_bad_rows(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        raw_heat=make_observations("1", [5, "junk", 7]) + make_observations("2", [5]),
        concept_catalog=[
            {"concept_id": "1", "concept": "AI"},
            {"concept_id": "2", "concept": "EV"},
        ],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    result_df = concept_heat_index(
        spark, data_dir, concepts=["AI", "AI", "ai"], output=warehouse.root
    )
    assert collect_sorted_rows(result_df, "concept", "hot_index") == [
        ("AI", 5.0),
        ("AI", 7.0),
    ]
    assert collect_sorted_rows(
        warehouse.versioned("quarantine/unknown_concepts").read()
    ) == [("ai",)]
    assert collect_sorted_rows(
        warehouse.versioned("quarantine/heat").read(), "val1", "reject_reason"
    ) == [("junk", "bad_val1")]
