"""Declared schemas of the raw inputs.

The pipeline never infers a schema: every reader passes one of these, so a
new or renamed column in the landing data cannot silently change a job.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, DateType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw click-event envelope: 8 columns, payload as a JSON string.
GTM_EVENTS = _struct(
    ("ingestion_time", LongType()),
    ("gtm_container_id", StringType()),
    ("event_name", StringType()),
    ("request_path", StringType()),
    ("request_method", StringType()),
    ("query_string", StringType()),
    ("visitor_region", StringType()),
    ("eventData", StringType()),
)

# Change logs: full row image plus change type and commit sequence.
_CHANGE_COLS = (("_pg_change_type", StringType()), ("_sort_by", LongType()))

LB_PRODUCTS_HISTORY = _struct(
    ("id", BinaryType()), ("name", StringType()), ("description", StringType()),
    ("price_eur", DoubleType()), ("image_url", StringType()),
    ("long_description", StringType()), *_CHANGE_COLS,
)
LB_ACCOUNTS_HISTORY = _struct(
    ("id", BinaryType()), ("first_name", StringType()), ("surname", StringType()),
    ("street", StringType()), ("house_number", StringType()),
    ("postal_code", StringType()), ("city", StringType()), ("country", StringType()),
    ("date_of_birth", DateType()), ("email", StringType()), *_CHANGE_COLS,
)
LB_PURCHASES_HISTORY = _struct(
    ("id", BinaryType()), ("cart_id", BinaryType()), ("account_id", BinaryType()),
    ("created_at", TimestampType()), ("total_eur", DoubleType()), *_CHANGE_COLS,
)
LB_PURCHASE_LINES_HISTORY = _struct(
    ("id", BinaryType()), ("purchase_id", BinaryType()), ("product_id", BinaryType()),
    ("name_snapshot", StringType()), ("unit_price_eur", DoubleType()),
    ("quantity", IntegerType()), *_CHANGE_COLS,
)

# Shop-state snapshots.
CARTS = _struct(
    ("id", BinaryType()), ("account_id", BinaryType()), ("status", StringType()),
    ("created_at", TimestampType()), ("updated_at", TimestampType()),
)
CART_ITEMS = _struct(
    ("id", BinaryType()), ("cart_id", BinaryType()), ("account_id", BinaryType()),
    ("product_id", BinaryType()), ("quantity", IntegerType()),
)

# Document sets.
DATASHEETS = _struct(
    ("path", StringType()), ("content", BinaryType()),
    ("modification_time", TimestampType()), ("length", LongType()),
)
SPEC_EXTRACTIONS = _struct(
    ("path", StringType()), ("file_name", StringType()),
    ("error_status", StringType()), ("response", StringType()),
)
MANUALS = _struct(
    ("source_path", StringType()), ("content", BinaryType()),
    ("modification_time", TimestampType()), ("length", LongType()),
)
PREPARED_MANUALS = _struct(("source_path", StringType()), ("search_document", StringType()))
QUESTIONS = _struct(
    ("question_id", LongType()), ("asked_at", TimestampType()),
    ("user_id", StringType()), ("text", StringType()),
)
REGISTERED_SOURCES = _struct(
    ("source_id", StringType()), ("path", StringType()), ("registered_at", TimestampType()),
)

# The products and accounts that the shop should have; a record holds one of the two.
SHOP_SEED = _struct(
    ("seed_no", LongType()),
    ("product", _struct(*[(f.name, f.dataType) for f in LB_PRODUCTS_HISTORY.fields if f.name in (
        "name", "description", "price_eur", "image_url", "long_description")])),
    ("account", _struct(*[(f.name, f.dataType) for f in LB_ACCOUNTS_HISTORY.fields if not f.name.startswith("_")])),
)
EMBEDDINGS = _struct(
    ("vec_id", LongType()), ("embedding", ArrayType(FloatType())), ("label", IntegerType()),
)

BY_NAME = {
    "gtm_events": GTM_EVENTS,
    "lb_products_history": LB_PRODUCTS_HISTORY,
    "lb_accounts_history": LB_ACCOUNTS_HISTORY,
    "lb_purchases_history": LB_PURCHASES_HISTORY,
    "lb_purchase_lines_history": LB_PURCHASE_LINES_HISTORY,
    "carts": CARTS,
    "cart_items": CART_ITEMS,
    "datasheets": DATASHEETS,
    "spec_extractions": SPEC_EXTRACTIONS,
    "manuals": MANUALS,
    "prepared_manuals": PREPARED_MANUALS,
    "prepared_manuals_previous": PREPARED_MANUALS,
    "registered_sources": REGISTERED_SOURCES,
    "shop_seed": SHOP_SEED,
    "questions": QUESTIONS,
    "embeddings": EMBEDDINGS,
}

# The four change logs collapsed into the star schema.
CHANGE_LOGS = ("lb_products_history", "lb_accounts_history",
               "lb_purchases_history", "lb_purchase_lines_history")
