"""Decoding of raw click events into typed tables.

Each decoder filters on event_name first (pushed into the parquet scan),
then parses only the payload fields its table needs with a declared JSON
schema.  Malformed JSON yields NULL payload columns instead of failing; a
field of the wrong JSON type yields NULL for that field only.  The same
transforms run on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.functions.timeparse import epoch_millis_to_ts, iso_timestamp
from shoplake.functions.variant import strict_json
from shoplake.sources import read_table

# Payload fields read for product views.
VIEW_PAYLOAD = "user_id string, ga_session_id string, items array<struct<item_id: string>>"

# Payload fields read for cart actions.
CART_PAYLOAD = (
    "timestamp string, user_id string, cart_id string, item_id string, item_name string, "
    "price double, previous_quantity int, new_quantity int, quantity_delta int, "
    "cart_action string, currency string"
)

# Payload fields read for basket events (purchase, abandon_cart).
BASKET_PAYLOAD = (
    "user_id string, transaction_id string, cart_id string, items array<struct<item_id: string, "
    "item_name: string, price: double, quantity: int, currency: string>>"
)

# Top-level texts of page views, and of sign-ups, account selections and deletions.
PAGE_FIELDS = ["user_id", "ga_session_id", "page_path", "page_title", "page_location", "page_referrer"]
ACCOUNT_EVENTS = ["sign_up", "account_selected", "account_deleted"]
ACCOUNT_FIELDS = ["user_id", "account_id", "selection_source", "method", "email", "name_surname", "domain", "first_name",
                  "surname", "city", "country"]

CART_COLUMNS = ["source_timestamp", "user_id", "cart_id", "product_id", "item_name", "price",
                "previous_quantity", "new_quantity", "quantity_delta", "cart_action", "currency"]


def decode_view_items(raw: DataFrame) -> DataFrame:
    """view_item rows -> event_view_item(ingest_timestamp, user_id, ga_session_id, product_id).

    One row per raw row, repeats kept.  product_id is item_id of the first
    element of items (``get`` gives NULL for an empty array instead of the
    ANSI index error).
    """
    views = raw.where(F.col("event_name") == "view_item")
    p = strict_json("eventData", VIEW_PAYLOAD)
    return views.select(
        epoch_millis_to_ts(F.col("ingestion_time")).alias("ingest_timestamp"),
        p.alias("p"),
    ).select(
        "ingest_timestamp", F.col("p.user_id").alias("user_id"),
        F.col("p.ga_session_id").alias("ga_session_id"),
        F.get(F.col("p.items"), 0)["item_id"].alias("product_id"),
    )


def decode_add_to_cart(raw: DataFrame) -> DataFrame:
    """add_to_cart rows -> event_add_to_cart; source time from the payload's ISO timestamp."""
    carts = raw.where(F.col("event_name") == "add_to_cart")
    p = strict_json("eventData", CART_PAYLOAD)
    return carts.select(p.alias("p")).select(
        iso_timestamp(F.col("p.timestamp")).alias("source_timestamp"),
        F.col("p.user_id").alias("user_id"), F.col("p.cart_id").alias("cart_id"),
        F.col("p.item_id").alias("product_id"), F.col("p.item_name").alias("item_name"),
        F.col("p.price").alias("price"), F.col("p.previous_quantity").alias("previous_quantity"),
        F.col("p.new_quantity").alias("new_quantity"), F.col("p.quantity_delta").alias("quantity_delta"),
        F.col("p.cart_action").alias("cart_action"), F.col("p.currency").alias("currency"),
    )


def decode_basket_events(raw: DataFrame) -> DataFrame:
    """purchase / abandon_cart rows -> one row per basket item with its 0-based index."""
    baskets = raw.where(F.col("event_name").isin("purchase", "abandon_cart"))
    p = strict_json("eventData", BASKET_PAYLOAD)
    parsed = baskets.select(
        epoch_millis_to_ts(F.col("ingestion_time")).alias("ingest_timestamp"), "event_name", p.alias("p"))
    return parsed.select(
        "ingest_timestamp", "event_name", F.col("p.user_id").alias("user_id"),
        F.col("p.transaction_id").alias("transaction_id"), F.col("p.cart_id").alias("cart_id"),
        F.posexplode(F.col("p.items")).alias("pos", "item"),
    ).select(
        "ingest_timestamp", "event_name", "user_id", "transaction_id", "cart_id",
        F.col("pos").cast("int").alias("item_index"), F.col("item.item_id").alias("product_id"),
        F.col("item.item_name").alias("item_name"), F.col("item.price").alias("price"),
        F.col("item.quantity").alias("quantity"), F.col("item.currency").alias("currency"),
    )


def _texts(raw: DataFrame, names: list[str], *columns: str) -> DataFrame:
    """The ingest time, ``columns`` and the payload's texts of these names, one row per raw row."""
    payload = strict_json("eventData", ", ".join(f"{n} string" for n in names))
    return raw.select(epoch_millis_to_ts(F.col("ingestion_time")).alias("ingest_timestamp"), *columns, payload.alias("p")).select(
        "ingest_timestamp", *columns, *[F.col(f"p.{n}").alias(n) for n in names])


def decode_page_views(raw: DataFrame) -> DataFrame:
    """page_view rows -> one typed row each; texts are taken as they are."""
    return _texts(raw.where(F.col("event_name") == "page_view"), PAGE_FIELDS)


def decode_account_events(raw: DataFrame) -> DataFrame:
    """Sign-ups, account selections and account deletions -> one typed row each."""
    return _texts(raw.where(F.col("event_name").isin(ACCOUNT_EVENTS)), ACCOUNT_FIELDS, "event_name")


def raw_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw click-event table with its declared schema."""
    return read_table(spark, base_dir, "gtm_events")


def event_view_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded product views (batch form of the streaming table)."""
    return decode_view_items(raw_events(spark, base_dir))


def event_add_to_cart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded cart actions (batch form of the streaming table)."""
    return decode_add_to_cart(raw_events(spark, base_dir))


def basket_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded purchase and abandon_cart basket items."""
    return decode_basket_events(raw_events(spark, base_dir))


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded page views (batch form of the streaming table)."""
    return decode_page_views(raw_events(spark, base_dir))


def account_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded account events (batch form of the streaming table)."""
    return decode_account_events(raw_events(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the decoders, over gtm_events.  JSON
# typing mirrors the decoders: strings take any JSON scalar's text, doubles
# take JSON numbers, integers take JSON integers; invalid JSON gives NULLs.

def _js(field: str) -> str:
    return f"CASE WHEN json_valid(eventData) THEN json_extract_string(eventData, '$.{field}') END"


def _jd(field: str) -> str:
    return (f"CASE WHEN json_valid(eventData) AND json_type(eventData, '$.{field}') IN "
            f"('DOUBLE','BIGINT','UBIGINT','HUGEINT') THEN CAST(json_extract(eventData, '$.{field}') AS DOUBLE) END")


def _ji(field: str) -> str:
    return (f"CASE WHEN json_valid(eventData) AND json_type(eventData, '$.{field}') IN ('BIGINT','UBIGINT') "
            f"THEN TRY_CAST(json_extract(eventData, '$.{field}') AS INTEGER) END")


_ISO_SQL = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$'"
_ZONE_SQL = r"'(Z|[+-]\d{2}:\d{2})$'"

EVENT_VIEW_ITEM_SQL = f"""
SELECT epoch_ms(ingestion_time) AS ingest_timestamp, {_js('user_id')} AS user_id,
       {_js('ga_session_id')} AS ga_session_id,
       CASE WHEN json_valid(eventData) AND json_type(eventData, '$.items') = 'ARRAY'
            AND json_type(eventData, '$.items[0]') = 'OBJECT'
            THEN json_extract_string(eventData, '$.items[0].item_id') END AS product_id
FROM gtm_events WHERE event_name = 'view_item'"""

EVENT_ADD_TO_CART_SQL = f"""
SELECT CASE WHEN regexp_matches(ts, {_ISO_SQL})
            THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(ts, {_ZONE_SQL}) THEN ts ELSE ts || 'Z' END
                                          AS TIMESTAMPTZ)) END AS source_timestamp,
       user_id, cart_id, product_id, item_name, price, previous_quantity, new_quantity, quantity_delta,
       cart_action, currency
FROM (SELECT {_js('timestamp')} AS ts, {_js('user_id')} AS user_id, {_js('cart_id')} AS cart_id,
             {_js('item_id')} AS product_id, {_js('item_name')} AS item_name, {_jd('price')} AS price,
             {_ji('previous_quantity')} AS previous_quantity, {_ji('new_quantity')} AS new_quantity,
             {_ji('quantity_delta')} AS quantity_delta, {_js('cart_action')} AS cart_action,
             {_js('currency')} AS currency
      FROM gtm_events WHERE event_name = 'add_to_cart')"""

EVENT_CTES_SQL = f"""
event_view_item AS ({EVENT_VIEW_ITEM_SQL}),
event_add_to_cart AS ({EVENT_ADD_TO_CART_SQL})"""

DECODE_VIEW_ITEMS_SQL = EVENT_VIEW_ITEM_SQL
DECODE_ADD_TO_CART_SQL = EVENT_ADD_TO_CART_SQL


def _texts_sql(names: list[str]) -> str:
    return ", ".join(f"{_js(n)} AS {n}" for n in names)


DECODE_PAGE_VIEWS_SQL = f"""
SELECT epoch_ms(ingestion_time) AS ingest_timestamp, {_texts_sql(PAGE_FIELDS)}
FROM gtm_events WHERE event_name = 'page_view'"""

DECODE_ACCOUNT_EVENTS_SQL = f"""
SELECT epoch_ms(ingestion_time) AS ingest_timestamp, event_name, {_texts_sql(ACCOUNT_FIELDS)}
FROM gtm_events WHERE event_name IN ('sign_up', 'account_selected', 'account_deleted')"""


def _item(field: str) -> str:
    return f"json_extract_string(item, '$.{field}')"


DECODE_BASKET_EVENTS_SQL = f"""
SELECT epoch_ms(ingestion_time) AS ingest_timestamp, event_name, {_js('user_id')} AS user_id,
       {_js('transaction_id')} AS transaction_id, {_js('cart_id')} AS cart_id,
       CAST(pos - 1 AS INTEGER) AS item_index, {_item('item_id')} AS product_id, {_item('item_name')} AS item_name,
       CASE WHEN json_type(item, '$.price') IN ('DOUBLE','BIGINT','UBIGINT') THEN CAST(json_extract(item, '$.price') AS DOUBLE) END AS price,
       CASE WHEN json_type(item, '$.quantity') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(item, '$.quantity') AS INTEGER) END AS quantity,
       {_item('currency')} AS currency
FROM (SELECT *, unnest(CAST(json_extract(eventData, '$.items') AS JSON[])) AS item,
             generate_subscripts(CAST(json_extract(eventData, '$.items') AS JSON[]), 1) AS pos
      FROM gtm_events
      WHERE event_name IN ('purchase', 'abandon_cart') AND json_valid(eventData)
        AND json_type(eventData, '$.items') = 'ARRAY')"""
