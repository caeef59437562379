"""Streaming job over stock returns."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from themeloom.functions.stats import EPSILON
from themeloom.operators import index, returns
from themeloom.operators.calendars import Calendar
from themeloom.operators.index import Holdings
from themeloom.operators.returns import Market
from themeloom.plans.loading import load_exposures
from themeloom.scaling.runtime import run_concurrently
from themeloom.schemas import RETURNS_SCHEMA
from themeloom.sources.inputs import stream_table
from themeloom.sources.warehouse import Warehouse
from themeloom.streaming.runner import process_available, format_load_id

_LIVE_INDEX_SCHEMA = "concept STRING, trade_date DATE, weighted_return DOUBLE, n_priced BIGINT, n_up BIGINT, n_down BIGINT"


def stream_concept_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update each concept's daily return and counts of advancing and declining stocks.

    Corrections can arrive at any time, so the full return history must be retained. It is stored in a table
    rather than in streaming state, and each batch reads and recomputes only the affected dates. Exposures are
    computed lazily from the membership log, once per call, when the first batch needs them.
    """
    warehouse = Warehouse(spark, output)
    returns_table = warehouse.appendable(
        "streamed_returns", RETURNS_SCHEMA, divide_by="trade_date"
    )
    index_table = warehouse.keyed(
        "live_return_index", _LIVE_INDEX_SCHEMA, ["concept", "trade_date"]
    )
    get_exposures = cache(partial(load_exposures, spark, data_dir))

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        all_returns = returns_table.read(
            without_load=format_load_id(batch_no)
        ).unionByName(batch_df)

        def update_index() -> None:
            exposures, market = run_concurrently(
                spark,
                get_exposures,
                lambda: Market.on(Calendar.of(batch_df, "trade_date"), all_returns),
            )
            index_table.upsert(
                _compute_index_with_breadth(Holdings(exposures, market)), batch_no
            )

        run_concurrently(
            spark,
            update_index,
            lambda: returns_table.append(batch_df, format_load_id(batch_no)),
        )

    stream = returns.filter_valid_returns(
        stream_table(spark, data_dir, "stock_returns", files_per_batch)
    )
    process_available(stream, process_batch, warehouse, "concept_returns")
    return index_table.read()


def _compute_index_with_breadth(holdings: Holdings) -> DataFrame:
    return index.return_index(
        holdings,
        expr("count(pct_chg) AS n_priced"),
        expr(f"count_if(pct_chg > {EPSILON}) AS n_up"),
        expr(f"count_if(pct_chg < -{EPSILON}) AS n_down"),
    ).filter("n_priced > 0")
