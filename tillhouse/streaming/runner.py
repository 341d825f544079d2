"""Read incoming files as a stream and apply each micro-batch to a versioned table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.datasets import Dataset
from tillhouse.functions.times import date_key, month_key
from tillhouse.sources.files import AVRO
from tillhouse.sources.folder import Folder
from tillhouse.sources.landed import with_landing_date
from tillhouse.sources.table import Progress, VersionedTable

ApplyBatch = Callable[[VersionedTable, DataFrame, Progress], None]

BYTES_PER_BATCH = 64 * 1024**3

_CHECKPOINT = "_checkpoint"


class PartitionGranularity(Enum):
    """The time span of each output partition, which determines how much data a micro-batch rewrites.

    Daily partitions suit frequent batches; monthly ones produce fewer files when batches span long time ranges.
    The value is the partition column name, so an existing table cannot be resumed with a different granularity.
    """

    DAY = "date_key"
    MONTH = "month_key"

    def of(self, timestamp: Column | str) -> Column:
        """Return the partition key for a timestamp."""
        return (
            date_key(timestamp)
            if self is PartitionGranularity.DAY
            else month_key(timestamp)
        )


def read_file_stream(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    file_format: str = "avro",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream raw records from Avro or Parquet files in ``path`` and its subdirectories.

    ``bytes_per_batch`` limits the micro-batch size so that a backlog is split across multiple batches.
    """
    reader = spark.readStream.format(
        AVRO if file_format == "avro" else file_format
    ).schema(dataset.schema)
    # Override maxFileAge: by default, Spark ignores late files more than a week older than the newest file.
    records = reader.load(
        path,
        recursiveFileLookup="true",
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge="36500d",
    )
    return with_landing_date(records, dataset)


def configure_trigger_and_checkpoint(
    writer: DataStreamWriter, path: str, every: str | None
) -> DataStreamWriter:
    """Set the trigger and store the checkpoint under the output path, so checkpoint and output are deleted together."""
    writer = writer.option("checkpointLocation", f"{path}/{_CHECKPOINT}")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    partition_by: str,
    apply_batch: ApplyBatch,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(table, batch_df, progress)`` for each new micro-batch.

    The callback must commit ``progress`` together with its rows. The output table is the query's
    only state, so no state accumulates in executor memory.
    """
    spark = stream.sparkSession
    if VersionedTable(spark, path, partition_by).exists and not Folder(
        spark, path
    ).holds(_CHECKPOINT):
        raise ValueError(
            f"{path} holds rows but no checkpoint, so there is no telling which files they came from"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch_df.sparkSession, path, partition_by)
        # Skip committed batches: Spark replays a batch if it stopped between the table and checkpoint commits.
        if table.progress.get("batch_id", -1) < batch_id:
            apply_batch(table, batch_df, {"batch_id": batch_id})

    return configure_trigger_and_checkpoint(
        stream.writeStream.foreachBatch(process_batch), path, every
    ).start()


def read_stream_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the streaming output table at ``path``, dropping its partition column."""
    table = VersionedTable(spark, path)
    return table.read().drop(table.partition_by)
