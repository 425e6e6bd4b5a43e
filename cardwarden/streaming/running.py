"""Helpers for starting streaming queries that write to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardwarden.session import with_fallbacks
from cardwarden.storage.scratch import tidy
from cardwarden.storage.warehouse import Warehouse

# Defaults applied when a stream starts, unless already set on the session.
STREAM_SETTINGS = {
    # State is never evicted, so it must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Approximate micro-batch size when processing a backlog.
BYTES_PER_MICRO_BATCH = 256 * 1024**3


def read_staged_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
        .parquet(path)
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that calls ``process_batch`` with each micro-batch of ``stream_df`` and its id.

    With a ``trigger_interval`` such as ``"1 minute"`` it keeps running; otherwise it stops after the available data.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with tidy(warehouse.spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).outputMode(
        output_mode
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    checkpoint_path = f"{warehouse.checkpoints}/{name}"
    with with_fallbacks(stream_df.sparkSession, STREAM_SETTINGS):
        return (
            writer.queryName(checkpoint_path)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )
