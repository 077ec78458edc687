"""Browsing visits: each user's click events, cut where the user was away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.functions.variant import strict_json
from shoplake.plans.decode import raw_events

GAP_MINUTES = 30
#: The event that each counter of a visit counts.
COUNTED = {"views": "view_item", "cart_actions": "add_to_cart", "purchases": "purchase"}


def visits(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Visits of ``events`` (user_id, at, event_name), where ``at`` is in epoch milliseconds.

    A visit ends where the user's next event is more than the gap away.  Events of
    one user within one slot of the gap's length always share a visit.  So each slot
    becomes one row first, combined where the events lie, and only slots are put in
    order.  A user has no more of them than the time covered has slots, however busy.
    """
    gap = gap_minutes * 60_000
    counters = {"events": F.count(F.lit(1)), **{c: F.count_if(F.col("event_name") == name) for c, name in COUNTED.items()}}
    slots = events.where(F.col("user_id").isNotNull() & F.col("at").isNotNull()).groupBy(
        "user_id", F.floor(F.col("at") / gap).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), *[c.alias(n) for n, c in counters.items()])
    order = Window.partitionBy("user_id").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    numbered = slots.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(order))
    return numbered.groupBy("user_id", "visit").agg(
        F.timestamp_millis(F.min("first")).alias("started_at"), F.timestamp_millis(F.max("last")).alias("ended_at"),
        *[F.sum(n).alias(n) for n in counters]).drop("visit")


def browsing_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visits of every user in the raw events, and how far each came."""
    return visits(raw_events(spark, base_dir).select(
        strict_json("eventData", "user_id string")["user_id"].alias("user_id"), F.col("ingestion_time").alias("at"), "event_name"))


BROWSING_VISITS_SQL = """
WITH e AS (SELECT CASE WHEN json_valid(eventData) THEN json_extract_string(eventData, '$.user_id') END AS user_id,
                  ingestion_time AS ms, event_name FROM gtm_events),
cut AS (SELECT *, CASE WHEN ms - lag(ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS opens FROM e WHERE user_id IS NOT NULL
        WINDOW w AS (PARTITION BY user_id ORDER BY ms)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ms ROWS UNBOUNDED PRECEDING) AS visit FROM cut)
SELECT user_id, epoch_ms(min(ms)) AS started_at, epoch_ms(max(ms)) AS ended_at, count(*) AS events,
       count(*) FILTER (event_name = 'view_item') AS views, count(*) FILTER (event_name = 'add_to_cart') AS cart_actions,
       count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit"""
