"""Read cost scales with the requested concepts, for both long-format and wide-format tables."""

import re
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.awkward_data import CONCEPT_NAMES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    recorded_plans,
    recorded_scans,
    collect_sorted_rows,
    run_sql,
    collect_scan_metrics,
    settings,
)
from themeloom.plans.index import (
    concept_return_index,
    index_panel_export,
    index_slice,
    stored_index_study,
)
from themeloom.plans.loading import heat_table, index_table
from themeloom.schemas import RETURN_INDEX_SCHEMA
from themeloom.sources import typed_panels
from themeloom.sources.clustered import ClusteredTable
from themeloom.sources.warehouse import Warehouse

N_CONCEPTS, N_DAYS = 4000, 250


def make_index_df(spark, n_concepts):
    return spark.range(n_concepts * N_DAYS).selectExpr(
        f"'c' || (id % {n_concepts}) AS concept",
        f"date_add(DATE '2023-01-01', int(id DIV {n_concepts})) AS trade_date",
        "double(id) AS weighted_return",
        "1L AS n_members",
    )


def make_concepts_df(spark, *concepts):
    return spark.createDataFrame(pa.table({"concept": pa.array(concepts, pa.string())}))


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("store")))
    index_df = make_index_df(spark, N_CONCEPTS)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        index_table(warehouse).replace(index_df)
        heat_df = index_df.selectExpr(
            "*", "0L AS seq", "1D AS concept_index", "2D AS hot_index", "0 AS signal"
        )
        heat_table(warehouse).replace(heat_df)
    return warehouse


def test_single_concept_slice_scans_at_most_two_pages(spark, large_store):
    slice_df = index_slice(
        spark, "unused", concepts=["c1234"], start=day("09-01"), stored=large_store.root
    )
    assert collect_sorted_rows(slice_df, "weighted_return") == [
        (1234.0 + N_CONCEPTS * n,) for n in range(243, N_DAYS)
    ]
    scan_metrics = collect_scan_metrics(slice_df)
    assert (
        scan_metrics["files"] == 1
        and scan_metrics["rows"] <= 2 * ClusteredTable.PAGE_ROWS
    )


def test_study_scans_few_pages_of_index_and_heat_tables(spark, large_store):
    study_df = stored_index_study(
        spark, "unused", concepts=["c7", "unknown"], output=large_store.root
    )
    assert collect_scan_metrics(study_df)["rows"] <= 8 * ClusteredTable.PAGE_ROWS
    assert collect_sorted_rows(study_df, "range_id", "hot_index") == [(1, 2.0)] * N_DAYS
    rejected_df = large_store.versioned("quarantine/study_periods").read()
    assert collect_sorted_rows(rejected_df, "concept", "reject_reason") == [
        ("unknown", "unknown_concept")
    ]


@pytest.mark.parametrize("n_keys", [0, 30, ClusteredTable.MOST_LISTED_KEYS + 1])
def test_lookup_returns_all_matching_rows_for_any_key_count(spark, large_store, n_keys):
    lookup_keys = [f"c{3 * i}" for i in range(n_keys)]
    matched_df = index_table(large_store).look_up(
        make_concepts_df(spark, None, *lookup_keys * 2)
    )
    assert dict(
        collect_sorted_rows(matched_df.groupBy("concept").count())
    ) == dict.fromkeys(lookup_keys, N_DAYS)


def test_lookup_supports_unclustered_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        index_slice(spark, "unused", concepts=["c1"], stored=warehouse.root)
    warehouse.versioned("return_index", RETURN_INDEX_SCHEMA).replace(
        make_index_df(spark, 3)
    )
    assert (
        collect_sorted_rows(
            index_table(warehouse).look_up(make_concepts_df(spark, "c1")), "concept"
        )
        == [("c1",)] * N_DAYS
    )


def test_clustering_does_not_shuffle_index_rows(spark, awkward_dir):
    with recorded_plans(spark) as plans:
        concept_return_index(spark, awkward_dir)
    assert not re.search(r"\) Exchange\nInput .*weighted_return", "".join(plans))


def test_typed_panels_preserve_names_and_types_and_support_column_pruning(
    spark, awkward_dir, tmp_path
):
    exported_df = index_panel_export(
        spark, awkward_dir, file_format="parquet", output=str(tmp_path)
    )
    assert_matches_sql(exported_df, "index_panel_export", awkward_dir)

    (version_dir,) = tmp_path.glob("typed_index_panels/version=*")
    panels = [
        pq.ParquetFile(file).read() for file in version_dir.glob("panel-*/*.parquet")
    ]
    assert len(panels) == 2 and {
        name for panel in panels for name in panel.column_names[1:]
    } > set(CONCEPT_NAMES)
    for panel in panels:
        assert panel.schema.types == [
            pa.date32(),
            *[pa.float64()] * (panel.num_columns - 1),
        ]
        assert panel[0].to_pylist() == sorted(panel[0].to_pylist())

    assert_matches_sql(
        index_slice(spark, awkward_dir, wide=str(version_dir)),
        "index_slice",
        awkward_dir,
    )
    with recorded_scans(spark) as scans:
        actual = index_slice(
            spark, "unused", concepts=["pm2.5"], wide=str(version_dir)
        ).toArrow()
    expected = run_sql("index_panel_export", awkward_dir).filter(
        pc.field("concept") == "pm2.5"
    )
    assert_same_rows(
        actual.drop(["range_id"]).rename_columns(expected.column_names), expected
    )
    assert {re.search("ReadSchema: (.*)", scan)[1] for scan in scans} <= {
        "struct<trade_date:date>",
        "struct<trade_date:date,pm2.5:double>",
    }


@pytest.mark.parametrize(
    "names",
    [[], ["TRADE_DATE", "_trade_date", "İ", "i", "ı", "I", "concept", "column_0", "*"]],
)
def test_typed_panels_round_trip_colliding_column_names(spark, tmp_path, names):
    rows = sorted((name, day("01-03"), float(i)) for i, name in enumerate(names))
    df = spark.createDataFrame(
        rows, "concept STRING, trade_date DATE, weighted_return DOUBLE"
    )
    typed_panels.write_typed_panels(df, str(tmp_path), concepts_per_panel=5)
    assert (
        collect_sorted_rows(typed_panels.read_typed_panels(spark, str(tmp_path)))
        == rows
    )


def test_panel_export_rejects_too_many_concepts_but_accepts_subset(
    spark, large_store, monkeypatch
):
    monkeypatch.setattr(typed_panels, "MOST_CONCEPTS", 100)
    options = {"file_format": "parquet", "stored": large_store.root}
    with pytest.raises(ValueError, match="at most 100"):
        index_panel_export(spark, "unused", **options)
    assert (
        index_panel_export(
            spark, "unused", concepts=["c1", "c2", "unknown"], **options
        ).count()
        == 2 * N_DAYS
    )


def test_index_slice_reads_externally_written_wide_table(spark, tmp_path):
    timestamps = [datetime(2023, 1, 3), datetime(2023, 1, 4, 15)]
    wide_columns = {
        "when": timestamps,
        "PM2.5": pa.array([1.5, None], pa.float32()),
        "a b": [1, 2],
        "unasked": ["x", "y"],
    }
    pq.write_table(pa.table(wide_columns), tmp_path / "index.parquet")
    slice_df = index_slice(
        spark,
        "unused",
        concepts=["PM2.5", "a b", "when"],
        wide=f"{tmp_path}/index.parquet",
    )
    assert collect_sorted_rows(
        slice_df, "range_id", "index_date", "weighted_return"
    ) == [
        *[(1, day("01-03"), 1.5), (1, day("01-04"), None)],
        *[(2, day("01-03"), 1.0), (2, day("01-04"), 2.0)],
    ]
