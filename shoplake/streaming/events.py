"""Incremental decoding of the raw click-event table.

A file-source stream over the landing folder feeds the decoders of
``shoplake.plans.decode`` and appends to a parquet table.  The file sink
and the checkpoint make the output exactly-once: a restart resumes after
the last committed micro-batch, neither losing nor repeating rows.  A full
refresh decodes everything again into a new table version with a new
checkpoint, leaving the old one untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.plans.decode import (decode_account_events, decode_add_to_cart, decode_basket_events, decode_page_views,
                                   decode_view_items)
from shoplake.plans.raw_events import dedup_events
from shoplake.sources.schemas import GTM_EVENTS

DECODERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "event_view_item": decode_view_items,
    "event_add_to_cart": decode_add_to_cart,
    "basket_items": decode_basket_events,
    "page_view": decode_page_views,
    "account_event": decode_account_events,
}


def raw_event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of raw events (parquet files) with the declared schema."""
    reader = spark.readStream.schema(GTM_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def start_decode(spark: SparkSession, table: str, landing: str, output: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream decoding raw events of ``landing`` into table ``table`` at ``output``.

    ``available_now`` processes what has landed and stops (a triggered
    run); otherwise the stream runs continuously every ``processing_time``.
    """
    decoded = DECODERS[table](raw_event_stream(spark, landing, max_files_per_trigger))
    writer = decoded.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).queryName(f"decode_{table}")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "15 seconds")
    return writer.start(output)


def run_decode(spark: SparkSession, table: str, landing: str, output: str, checkpoint: str) -> None:
    """Triggered run: decode everything new since the last run, then stop."""
    q = start_decode(spark, table, landing, output, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def full_refresh(spark: SparkSession, table: str, landing: str, table_root: str, version: int) -> str:
    """Rebuild ``table`` from all landed events into version folder ``version`` (new checkpoint).

    Returns the new table folder; readers switch to it once the run ends.
    """
    root = table_root.rstrip("/")
    out, ckpt = f"{root}/v{version:06d}/data", f"{root}/v{version:06d}/_checkpoint"
    run_decode(spark, table, landing, out, ckpt)
    return out


def start_landing(spark: SparkSession, landing: str, output: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append every raw event to the table folder ``output``, however late it comes.

    Repeats are removed by ``read_deduplicated``: a stream would have to keep
    all event ids for ever, or lose late events.
    """
    writer = raw_event_stream(spark, landing).writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start(output)


def read_deduplicated(spark: SparkSession, table: str) -> DataFrame:
    """The landed raw events, one row per event id (the earliest ingestion)."""
    return dedup_events(spark.read.schema(GTM_EVENTS).parquet(table))
