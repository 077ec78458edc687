"""Jobs over the raw click-event table: dedup, counters, landing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions.variant import strict_json
from shoplake.plans.decode import raw_events
from shoplake.sources.schemas import GTM_EVENTS

RAW_COLUMNS = [f.name for f in GTM_EVENTS.fields]


def dedup_events(raw: DataFrame) -> DataFrame:
    """One row per event id (earliest ingestion wins); id-less rows deduplicated on all columns.

    Aggregation, not a window: ``min_by`` per event id combines map-side,
    so redelivered batches shrink before the shuffle.
    """
    with_id = raw.select("*", strict_json("eventData", "event_id: string")["event_id"].alias("_eid"))
    keyed = with_id.where(F.col("_eid").isNotNull()).groupBy("_eid").agg(
        F.min_by(F.struct(*RAW_COLUMNS), F.struct("ingestion_time", *RAW_COLUMNS)).alias("r"))
    first = keyed.select(*[F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS])
    unkeyed = with_id.where(F.col("_eid").isNull()).select(*RAW_COLUMNS).distinct()
    return first.unionByName(unkeyed)


def dedup_raw_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw events with re-appended batches and client retries removed."""
    return dedup_events(raw_events(spark, base_dir))


def write_deduplicated(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the deduplicated raw table to ``out_path`` (which must not exist yet)."""
    dedup_raw_events(spark, base_dir).write.mode("errorifexists").parquet(out_path)


def event_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows per event name."""
    return raw_events(spark, base_dir).groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))


def event_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storefront overview counters in one pass over the raw events."""
    name = F.col("event_name")
    return raw_events(spark, base_dir).agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if(name == "page_view").alias("page_views"),
        F.count_if(name == "sign_up").alias("registrations"), F.count_if(name == "purchase").alias("purchases"),
        F.count_if(name == "abandon_cart").alias("abandoned_carts"))


def landing_marker_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test marker: raw rows and the rows that reach the view and cart tables."""
    raw = raw_events(spark, base_dir).select(
        "event_name", strict_json("eventData", "test_marker: string")["test_marker"].alias("marker"))
    return raw.where(F.col("marker").isNotNull()).groupBy("marker").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("event_name") == "view_item").alias("view_rows"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("cart_rows"))


def _jstr(field: str) -> str:
    return f"CASE WHEN json_valid(eventData) THEN json_extract_string(eventData, '$.{field}') END"


EVENT_NAME_COUNTS_SQL = "SELECT event_name, count(*) AS events FROM gtm_events GROUP BY event_name"
EVENT_OVERVIEW_SQL = """SELECT count(*) AS total_events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
  count(*) FILTER (WHERE event_name = 'sign_up') AS registrations,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  count(*) FILTER (WHERE event_name = 'abandon_cart') AS abandoned_carts FROM gtm_events"""
LANDING_MARKER_CHECK_SQL = f"""SELECT marker, count(*) AS raw_rows,
  count(*) FILTER (WHERE event_name = 'view_item') AS view_rows,
  count(*) FILTER (WHERE event_name = 'add_to_cart') AS cart_rows
FROM (SELECT event_name, {_jstr('test_marker')} AS marker FROM gtm_events) WHERE marker IS NOT NULL GROUP BY marker"""
# Event ids of the deduplicated table: exactly the distinct ids of the input.
DEDUP_EVENT_IDS_SQL = f"SELECT DISTINCT {_jstr('event_id')} AS event_id FROM gtm_events WHERE {_jstr('event_id')} IS NOT NULL"


def marker_count(spark: SparkSession, base_dir: str, marker: str) -> DataFrame:
    """Raw rows whose payload text contains ``marker`` (a quick landing probe on the raw table)."""
    return raw_events(spark, base_dir).agg(
        F.count_if(F.col("eventData").contains(F.lit(marker))).alias("rows_with_marker"))
