"""Streaming SCD type 1: change logs followed into current-state tables.

Each micro-batch of change rows is reduced to its winning change per key (the same
aggregation as the batch collapse) and appended to a Parquet table.  Readers keep the
latest change of each key.  Deletes stay in the table, so a late, older row can never
revive a deleted key.  A batch that comes again after a failure appends the same
changes once more, which alters nothing that readers see.  Now and then ``compact``
writes the latest changes to a new table, which the next run continues.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplake.operators.cdc import current_state, latest_changes


def start_cdc(spark: SparkSession, log_dir: str, schema: StructType, table_dir: str, checkpoint: str,
              keys: Sequence[str] = ("id",), available_now: bool = True,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that follows change log ``log_dir`` into the table at ``table_dir``."""
    def append(batch: DataFrame, _: int) -> None:
        latest_changes(batch, keys).drop("_deleted").write.mode("append").parquet(table_dir)

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(log_dir).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def run_cdc(spark: SparkSession, log_dir: str, schema: StructType, table_dir: str, checkpoint: str,
            keys: Sequence[str] = ("id",), max_files_per_trigger: int | None = None) -> None:
    """Triggered run: apply every change that landed since the last run, then stop."""
    q = start_cdc(spark, log_dir, schema, table_dir, checkpoint, keys, True, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_current(spark: SparkSession, table_dir: str, project: Callable[[DataFrame], DataFrame],
                 keys: Sequence[str] = ("id",)) -> DataFrame:
    """The current-state table: the latest change of every key that is not deleted, projected."""
    return project(current_state(spark.read.parquet(table_dir), keys))


def compact(spark: SparkSession, table_dir: str, new_dir: str, keys: Sequence[str] = ("id",)) -> None:
    """Write the latest change of every key, deletes included, to a new table folder."""
    latest_changes(spark.read.parquet(table_dir), keys).drop("_deleted").write.parquet(new_dir)
