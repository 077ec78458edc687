"""Key rendering: binary UUIDs as canonical text, stable chunk ids."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


# The 32 digits of an id, and where the dashes go.
_UUID_DIGITS = "^(.{8})(.{4})(.{4})(.{4})(.{12})$"
_UUID_TEXT = "$1-$2-$3-$4-$5"


def canonical_uuid(col: Column | str) -> Column:
    """16-byte binary UUID -> lowercase 8-4-4-4-12 text; NULL stays NULL.

    The bytes are rendered through hex, never decoded as characters, so
    leading zero bytes keep their '00'.  Change logs carry binary ids while
    click events carry this text, so it is the join key between the two.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(F.hex(c)), _UUID_DIGITS, _UUID_TEXT)


def stable_chunk_id(path: Column, local_id: Column) -> Column:
    """sha256(path) || '-' || local chunk id: stable across reruns of the preparation."""
    return F.concat(F.sha2(path, 256), F.lit("-"), local_id)


def register_sql_functions(spark) -> None:
    """Register canonical_uuid as a temporary SQL function (inlined by Catalyst)."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION canonical_uuid(id BINARY) RETURNS STRING
                  RETURN regexp_replace(lower(hex(id)), '{_UUID_DIGITS}', '{_UUID_TEXT}')""")
