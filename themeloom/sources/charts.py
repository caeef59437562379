"""Read and write chart data as JSON Lines: one document per concept, with a sorted array of points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, inline, sort_array, struct

from themeloom.schemas import CHART_DOCUMENT_SCHEMA


def write_charts(
    points: DataFrame, path: str, points_per_document: int | None = None
) -> None:
    """Write numbered chart points. If `points_per_document` is set, split each series into chunks keyed by `part`."""
    point = struct("point_no", "trade_date", "concept_index", "hot_index", "marker")
    part_cols = (
        [expr(f"int((point_no - 1) DIV {points_per_document}) AS part")]
        if points_per_document
        else []
    )
    points.groupBy("concept", *part_cols).agg(
        sort_array(collect_list(point)).alias("points")
    ).write.json(path)


def read_charts(spark: SparkSession, path: str) -> DataFrame:
    """Read chart documents and explode them into one row per point."""
    return (
        spark.read.schema(CHART_DOCUMENT_SCHEMA)
        .json(path)
        .select("concept", inline("points"))
    )
