"""Wide-format Parquet panels for analytics tools: one row per date, a date column, then a DOUBLE column per concept.

Concept names become part of the schema, which is held on the driver, so the number of concepts is capped. The
CSV panels in `themeloom.sources.panels` have no such limit.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.operators.merge import union_batches
from themeloom.scaling.runtime import run_concurrently, scratch_table
from themeloom.sources.folders import AtomicDirectory

MOST_CONCEPTS = 10_000
_LONG_FORMAT_SCHEMA = "concept STRING, trade_date DATE, weighted_return DOUBLE"


def pivot_panel(
    rows: DataFrame, key: str, value: str, names: Sequence[str]
) -> DataFrame:
    """Pivot `rows` to wide format, with one column for each `key` value listed in `names`."""
    return (
        rows.groupBy("trade_date")
        .pivot(key, list(names))
        .agg(F.max(value))
        .toDF("trade_date", *names)
    )


def unpivot_panel(
    panel: DataFrame, concepts: Collection[str] | None = None
) -> DataFrame:
    """Unpivot a wide DataFrame to (concept, trade_date, weighted_return), reading only `concepts` if given.

    Columns are selected by position, so their names may contain any characters. Empty cells become null returns.
    """
    aliases = [f"column_{col}" for col in range(len(panel.columns))]
    value_cols = [
        F.col(col).cast("double").alias(name)
        for col, name in zip(aliases[1:], panel.columns[1:], strict=True)
        if concepts is None or name in concepts
    ]
    if not value_cols:
        return panel.sparkSession.createDataFrame([], _LONG_FORMAT_SCHEMA).limit(0)
    date_col = F.col(aliases[0]).cast("date").alias("trade_date")
    long_df = panel.toDF(*aliases).unpivot(
        [date_col], value_cols, "concept", "weighted_return"
    )
    return long_df.select("concept", "trade_date", "weighted_return")


def write_typed_panels(
    rows: DataFrame, path: str, concepts_per_panel: int = 250
) -> None:
    """Write (concept, trade_date, weighted_return) rows as wide `panel-NNN` tables, each one file sorted by date.

    Many readers, including Spark, reject column names that differ only in case, so such concepts go to separate
    panels. If a concept is itself named trade_date, that panel's date column is prefixed with an underscore.
    """
    spark, rows = rows.sparkSession, scratch_table(
        rows.select("concept", "trade_date", "weighted_return")
    )
    names = sorted(
        row.concept
        for row in rows.select("concept").distinct().limit(MOST_CONCEPTS + 1).collect()
    )
    if len(names) > MOST_CONCEPTS:
        raise ValueError(
            f"typed panels hold at most {MOST_CONCEPTS} concepts; name some, or export CSV panels"
        )

    def write_panel(panel_path: str, concepts: list[str]) -> None:
        date_column = "trade_date"
        while date_column in map(_normalize_case, concepts):
            date_column = f"_{date_column}"
        panel = pivot_panel(
            rows.filter(F.col("concept").isin(concepts)),
            "concept",
            "weighted_return",
            concepts,
        )
        # A panel has only one row per date, so it is small enough for a single task to write.
        panel.toDF(date_column, *concepts).repartition(1).sortWithinPartitions(
            date_column
        ).write.parquet(panel_path)

    panels = enumerate(_assign_to_panels(names, concepts_per_panel))
    run_concurrently(
        spark,
        *(
            partial(write_panel, f"{path}/panel-{index:03d}", columns)
            for index, columns in panels
        ),
    )


def read_typed_panels(
    spark: SparkSession, path: str, concepts: Collection[str] | None = None
) -> DataFrame:
    """Read a directory of panels, or one wide table from any tool, in long format, keeping only `concepts` if given.

    Concepts are identified from the stored schemas alone, so panels with no requested concept are not scanned.
    """
    directory = AtomicDirectory(spark, path)
    paths = [directory.path_of(name) for name in directory.names("panel-")] or [path]
    panels = run_concurrently(
        spark, *(partial(spark.read.parquet, panel) for panel in paths)
    )
    return union_batches(*(unpivot_panel(panel, concepts) for panel in panels))


def _assign_to_panels(names: Sequence[str], size: int) -> list[list[str]]:
    """Assign names to panels first-fit, avoiding case-insensitive collisions. Always return at least one panel."""
    panels: list[dict[str, str]] = [{}]
    for name in names:
        normalized_name = _normalize_case(name)
        target_panel = next(
            (
                panel
                for panel in panels
                if len(panel) < size and normalized_name not in panel
            ),
            None,
        )
        if target_panel is None:
            panels.append(target_panel := {})
        target_panel[normalized_name] = name
    return [list(panel.values()) for panel in panels]


def _normalize_case(name: str) -> str:
    """Case-fold a name and, as some readers do, strip the combining dot left by a dotted capital I (U+0130)."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")
