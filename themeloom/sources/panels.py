"""Wide-format CSV panels: one row per date, with a date column followed by one column per concept or stock."""

import math
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from themeloom.functions.evaluation import literal_array
from themeloom.scaling.runtime import get_shuffle_partitions

_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_CSV_HEADER_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+"
_TOTALS_SCHEMA = "month_end DATE, n_values BIGINT, n_missing BIGINT, value_sum DOUBLE"
_MOST_COLUMNS, _MOST_CELLS = 1000, 2_000_000


def get_max_panel_width(n_dates: int) -> int:
    """Return the maximum number of series for a panel with `n_dates` rows."""
    return max(min(_MOST_CELLS // max(n_dates, 1), _MOST_COLUMNS), 1)


def write_csv_panels(
    series: DataFrame,
    dates: Sequence[date],
    n_series: int,
    path: str,
    series_per_panel: int = 200,
    compressed: bool = False,
) -> None:
    """Write (name, value array) rows as one CSV file per panel. Array positions correspond to `dates`.

    A series that rarely changes may list only its change points, with a third column holding the date index at
    which each value starts. Values are then forward-filled, and cells before the first change are empty.

    Pivoting to a column per series would put every name into one schema. Instead, series are hash-partitioned into
    panels of bounded size, each serialized by a single task. Each panel gets its own partition directory, which
    makes Spark sort the output. `compressed` panels are gzip files in a single directory and avoid that sort.
    """
    n_panels = max(math.ceil(n_series / series_per_panel), 1)
    date_labels = [str(day).encode() for day in dates]
    start_index_cols = ["first_days"] * (len(series.columns) > 2)
    assigned_df = series.toDF("name", "cells", *start_index_cols).select(
        pmod(xxhash64("name"), lit(n_panels)).cast("int").alias("panel"),
        expr("""binary(concat('"', replace(name, '"', '""'), '"')) AS heading"""),
        "cells",
        *start_index_cols,
    )

    def to_csv(panel: pa.Table) -> pa.Table:
        panel = panel.sort_by("heading")
        cells = panel["cells"].combine_chunks()
        cell_bytes = (
            cells.flatten()
            .cast(pa.binary())
            .fill_null(b"")
            .to_numpy(zero_copy_only=False)
        )
        column_indices = cells.value_parent_indices().to_numpy()
        if start_index_cols:
            date_indices = panel["first_days"].combine_chunks().flatten().to_numpy()
        else:
            date_indices = np.arange(len(column_indices)) - np.searchsorted(
                column_indices, column_indices
            )
        sort_order = np.argsort(date_indices, kind="stable")
        offsets = np.searchsorted(
            date_indices[sort_order], np.arange(len(date_labels) + 1)
        ).tolist()
        row = np.full(len(panel), b"", object)
        chunks = [
            b"trade_date,",
            b",".join(panel["heading"].fill_null(b"").to_pylist()),
        ]
        line = b",".join(row)
        for date_label, start, stop in zip(date_labels, offsets, offsets[1:]):
            if start < stop:
                change_indices = sort_order[start:stop]
                row[column_indices[change_indices]] = cell_bytes[change_indices]
                line = b",".join(row.tolist())
            chunks += b"\n", date_label, b",", line
        return pa.table({"panel": panel["panel"][:1], "text": [b"".join(chunks)]})

    df = assigned_df.repartitionById(
        min(n_panels, get_shuffle_partitions(series.sparkSession)), "panel"
    )
    df = df.withColumn("cells", col("cells").cast("ARRAY<STRING>"))
    panels_df = (
        df.groupBy("panel")
        .applyInArrow(to_csv, "panel INT, text BINARY")
        .selectExpr("panel", "string(text)")
    )
    if compressed:
        panels_df.drop("panel").write.option("maxRecordsPerFile", 1).text(
            path, compression="gzip"
        )
    else:
        panels_df.write.partitionBy("panel").text(path)


def read_csv_panels(spark: SparkSession, path: str, wide: bool = False) -> DataFrame:
    """Read all CSV panels in a directory as (name, trade_date, value) rows, taking names from the headers.

    If `wide` is set, return one row per panel with its series `names` and its unparsed data lines as `body`.
    """
    files_df = spark.read.schema("text STRING").text(
        path, wholetext=True, recursiveFileLookup=True
    )
    header = regexp_extract("text", _CSV_HEADER_PATTERN, 0)
    unquote_sql = """field -> IF(startswith(field, '"'),
                              replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    panels_df = files_df.select(
        regexp_extract_all(
            concat(lit(","), header), lit(f",({_CSV_FIELD_PATTERN})")
        ).alias("fields"),
        substr(col("text").cast("binary"), octet_length(header) + 1).alias("body"),
    ).selectExpr(
        f"transform(slice(fields, 2, size(fields)), {unquote_sql}) AS names", "body"
    )
    if wide:
        return panels_df
    return (
        panels_df.select(
            "names",
            explode_outer(split(col("body").cast("string"), r"\r?\n")).alias("line"),
        )
        .selectExpr("names", "split(line, ',') AS cells")
        .selectExpr("names", "try_cast(cells[0] AS DATE) AS trade_date", "cells")
        .selectExpr(
            "names", "trade_date", "posexplode_outer(cells) AS (position, cell)"
        )
        .filter("position > 0")
        .selectExpr(
            "names[position - 1] AS name",
            "trade_date",
            "double(nullif(cell, '')) AS value",
        )
    )


def compute_monthly_totals(panels_df: DataFrame) -> DataFrame:
    """Compute control totals from `read_csv_panels(wide=True)` for each series and month that has a value.

    A series never spans panels, so the task that reads a panel also aggregates it. `names` may have any element type.
    """

    def aggregate_panel(names: pa.Array, body: pa.Buffer) -> pa.RecordBatch:
        column_types = {"date": pa.date32()} | {
            str(index): pa.float64() for index in range(len(names))
        }
        table = csv.read_csv(
            pa.BufferReader(body),
            csv.ReadOptions(
                column_names=list(column_types),
                use_threads=False,
                block_size=body.size + 1,
            ),
            convert_options=csv.ConvertOptions(
                column_types=column_types, null_values=[""]
            ),
        )
        cells = pa.concat_arrays(
            [chunk for column in table.columns[1:] for chunk in column.chunks]
        )
        values = cells.fill_null(0).to_numpy().reshape(len(names), -1).T
        has_value = (
            cells.is_valid().to_numpy(zero_copy_only=False).reshape(len(names), -1).T
        )
        row_months = table["date"].to_numpy().astype("datetime64[M]")
        months, n_rows = np.unique(row_months, return_counts=True)
        counts, sums = (
            np.stack(
                [matrix[row_months == month].sum(axis=0) for month in months], axis=1
            )
            for matrix in (has_value, values)
        )
        column, month = nonzero = np.nonzero(counts)
        month_ends = (months + 1).astype("datetime64[D]") - 1
        totals = {
            "n_values": counts[nonzero],
            "n_missing": n_rows[month] - counts[nonzero],
            "value_sum": sums[nonzero],
        }
        return pa.record_batch(
            {"name": names.take(column), "month_end": month_ends[month], **totals}
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, body in zip(batch["names"], batch["body"]):
                if len(names) and body.as_buffer().size > len("\r\n"):
                    yield aggregate_panel(names.values, body.as_buffer())

    name_field = StructField(
        "name", panels_df.schema.toNullable()["names"].dataType.elementType
    )
    return panels_df.mapInArrow(
        aggregate_batches, StructType([name_field, *StructType.fromDDL(_TOTALS_SCHEMA)])
    )
