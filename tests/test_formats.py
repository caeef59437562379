"""Data exchange formats round-trip without loss."""

import csv
import gzip
import json
from datetime import timedelta
from unittest.mock import MagicMock

from tests.awkward_data import CONCEPT_NAMES
from tests.support import (
    assert_matches_sql,
    day,
    make_event,
    get_physical_plan,
    collect_sorted_rows,
    write_inputs,
)
from themeloom.plans.catalog import catalog_csv_load
from themeloom.plans.index import index_input_panels
from themeloom.sources import charts, jdbc, panels, typed_panels
from themeloom.sources.warehouse import Warehouse

DAYS = [day("01-03"), day("01-04"), day("01-05")]
SERIES = {name: [n / 3, -1e-12 * n, None] for n, name in enumerate(CONCEPT_NAMES)}
LONG_ROWS = sorted(
    (name, trade_date, value)
    for name in SERIES
    for trade_date, value in zip(DAYS, SERIES[name])
)


def test_loads_spreadsheet_catalog_csv_and_quarantines_bad_lines(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, concept_catalog=[{"concept_id": "007", "concept": "锂电池"}]
    )
    (tmp_path / "export.csv").write_bytes(
        '锂电池,007\r\n"a,b",8\r\n\r\nno id\r\n'.encode("utf-8-sig")
    )
    warehouse = Warehouse(spark, f"{tmp_path}/output")
    entries_df = catalog_csv_load(
        spark, data_dir, csv_path=f"{tmp_path}/export.csv", output=warehouse.root
    )
    assert collect_sorted_rows(entries_df, "concept", "concept_id", "in_catalog") == [
        ("a,b", "8", False),
        ("锂电池", "007", True),
    ]
    assert collect_sorted_rows(
        warehouse.versioned("quarantine/catalog_lines").read()
    ) == [("no id", "bad_line")]


def test_csv_panels_are_standard_csv_and_round_trip(spark, tmp_path):
    series_df = spark.createDataFrame(
        SERIES.items(), "concept STRING, concept_returns ARRAY<DOUBLE>"
    )
    panels.write_csv_panels(
        series_df, DAYS, len(SERIES), f"{tmp_path}/panels", series_per_panel=4
    )
    assert (
        collect_sorted_rows(panels.read_csv_panels(spark, f"{tmp_path}/panels"))
        == LONG_ROWS
    )

    file_contents = [
        file.read_text(encoding="utf-8") for file in tmp_path.glob("panels/*/part-*")
    ]
    tables = [
        list(csv.reader(text.splitlines(keepends=True))) for text in file_contents
    ]
    assert len(tables) > 1
    assert all(
        [row[0] for row in table] == ["trade_date", *map(str, DAYS)] for table in tables
    )
    assert sorted(name for table in tables for name in table[0][1:]) == sorted(
        CONCEPT_NAMES
    )


def test_reads_external_csv_panel_using_its_header(spark, tmp_path):
    (tmp_path / "panel.csv").write_bytes(b'date,PM2.5,"a,b"\r\n2023-01-03,1.5,\r\n')
    rows = collect_sorted_rows(panels.read_csv_panels(spark, str(tmp_path)))
    assert rows == [("PM2.5", DAYS[0], 1.5), ("a,b", DAYS[0], None)]


def test_input_panels_are_complete_compressed_and_aggregated_without_explode(
    spark, tmp_path
):
    log = [
        make_event("AI", f"S{n:03d}", DAYS[0] + timedelta(n), similarity=0.25)
        for n in range(300)
    ]
    data_dir = write_inputs(tmp_path, membership_log=log)
    totals_df = index_input_panels(spark, data_dir, output=f"{tmp_path}/output")
    assert "Generate" not in get_physical_plan(
        totals_df
    ) and "Exchange" not in get_physical_plan(totals_df)
    assert_matches_sql(totals_df, "index_input_panels", data_dir)

    compressed_parts = [
        file.read_bytes() for file in tmp_path.glob("output/exposures_panels/*/part-*")
    ]
    text = b"".join(map(gzip.decompress, compressed_parts)).decode()
    header, *lines = csv.reader(text.splitlines())
    assert list(map(json.loads, header[1:])) == [["AI", row["symbol"]] for row in log]
    assert lines == [
        [str(row["event_date"]), *["0.25"] * n, *[""] * (300 - n)]
        for n, row in enumerate(log, 1)
    ]
    assert sum(map(len, compressed_parts)) < len(text) / 20


def test_pivot_and_unpivot_are_inverses(spark):
    long_df = spark.createDataFrame(
        LONG_ROWS, "concept STRING, trade_date DATE, weighted_return DOUBLE"
    )
    wide_df = typed_panels.pivot_panel(
        long_df, "concept", "weighted_return", CONCEPT_NAMES
    )
    assert wide_df.columns == ["trade_date", *CONCEPT_NAMES]
    assert collect_sorted_rows(typed_panels.unpivot_panel(wide_df)) == LONG_ROWS


def test_large_chart_is_written_as_one_ordered_document(spark, tmp_path):
    value_exprs = (
        "current_date() AS trade_date",
        "1D AS concept_index",
        "2D AS hot_index",
        "1D AS marker",
    )
    charts.write_charts(
        spark.range(60_000, 0, -1).selectExpr(
            "'AI' AS concept", "id AS point_no", *value_exprs
        ),
        f"{tmp_path}/charts",
    )
    (line,) = (
        line
        for file in tmp_path.glob("charts/part-*")
        for line in file.read_bytes().splitlines()
    )
    assert [point["point_no"] for point in json.loads(line)["points"]] == list(
        range(1, 60_001)
    )


def test_chart_is_split_when_points_per_document_is_set(spark, tmp_path):
    lengths = dict.fromkeys(CONCEPT_NAMES, 3) | {"long": 7}
    points = sorted(
        (name, n + 1, DAYS[0], None, n / 7, None)
        for name in lengths
        for n in range(lengths[name])
    )
    schema = "concept STRING, point_no INT, trade_date DATE, concept_index DOUBLE, hot_index DOUBLE, marker DOUBLE"
    charts.write_charts(
        spark.createDataFrame(points[::-1], schema),
        f"{tmp_path}/charts",
        points_per_document=3,
    )
    assert (
        collect_sorted_rows(charts.read_charts(spark, f"{tmp_path}/charts")) == points
    )

    lines = [
        line
        for file in tmp_path.glob("charts/part-*")
        for line in file.read_bytes().splitlines()
    ]
    point_numbers = {
        (doc["concept"], doc["part"]): [p["point_no"] for p in doc["points"]]
        for doc in map(json.loads, lines)
    }
    assert point_numbers == {(name, 0): [1, 2, 3] for name in lengths} | {
        ("long", 1): [4, 5, 6],
        ("long", 2): [7],
    }


def test_jdbc_read_partitions_by_date_and_casts_columns(spark):
    mock_spark = MagicMock()
    options = mock_spark.read.format("jdbc").options
    options.return_value.load.return_value = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP '2023-01-05 15:00', 'A', 1.50, 0), (TIMESTAMP '2023-01-06', 'A', 2.00, 0)"
        " AS prices(day, code, change, unused)"
    )
    returns_df = jdbc.read_returns(
        mock_spark,
        {"url": "jdbc:none"},
        "prices",
        DAYS[0],
        DAYS[2],
        ("day", "code", "change"),
    )
    assert collect_sorted_rows(returns_df) == [(DAYS[2], "A", 1.5)]
    partition_options = {
        "partitionColumn": "day",
        "lowerBound": "2023-01-03",
        "upperBound": "2023-01-06",
        "numPartitions": "3",
    }
    options.assert_called_once_with(
        url="jdbc:none", dbtable="prices", **partition_options
    )


def test_jdbc_append_creates_table_with_log_column_widths():
    mock_df = MagicMock(columns=["symbol", "concept", "other"])
    jdbc.append_rows(mock_df, {"url": "jdbc:none"}, "log")
    options = mock_df.write.format("jdbc").options
    assert (
        options.call_args.kwargs["createTableColumnTypes"]
        == "symbol VARCHAR(9), concept VARCHAR(30)"
    )
    options().mode.assert_called_once_with("append")
