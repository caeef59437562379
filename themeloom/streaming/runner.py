"""Helpers for running streaming queries over all currently available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from themeloom.scaling.runtime import materialize
from themeloom.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]


def format_load_id(batch_no: int) -> str:
    """Return the zero-padded load ID a micro-batch uses when appending to a table."""
    return f"{batch_no:09d}"


def filter_affected_partitions(
    batch_df: DataFrame, table_df: DataFrame, partition_col: str
) -> DataFrame:
    """Filter `table_df` to the partitions whose `partition_col` value appears in `batch_df`."""
    return table_df.filter(
        col(partition_col).isin(
            [row[0] for row in batch_df.select(partition_col).distinct().collect()]
        )
    )


def process_available(
    stream: DataFrame, handler: BatchHandler, warehouse: Warehouse, checkpoint_name: str
) -> None:
    """Process all available input with `handler`, checkpointing offsets and state under `checkpoint_name`.

    Spark replays a batch after a failure, so `handler` must key its writes by batch number to be idempotent.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=warehouse.path_of(f"checkpoints/{checkpoint_name}")
    ).awaitTermination()


def process_available_stateful(
    stream: DataFrame, handler: BatchHandler, warehouse: Warehouse, checkpoint_name: str
) -> None:
    """Run `process_available` on a streaming aggregation, whose batches contain only the updated groups.

    Each batch is materialized exactly once before `handler` runs: the state must be committed even when
    `handler` skips an already written batch, and must not be updated again for each output it writes.
    """
    process_available(
        stream,
        lambda batch_df, batch_no: handler(materialize(batch_df), batch_no),
        warehouse,
        checkpoint_name,
    )
