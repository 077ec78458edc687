"""VARIANT helpers for semi-structured service output.

Extraction output comes in two shapes: bare scalars (``"weight_kg": 1.8``)
and value wrappers (``"weight_kg": {"value": 1.8}``).  These helpers read
either shape and convert numbers given as text only when the text wholly
holds a decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_INT_MAX = 2147483647
#: The mark that follows a whole JSON value.
END = 7


def marked(text: Column | str) -> Column:
    """An array of what ``text`` holds and the mark {"_end": END}."""
    return F.concat(F.lit("["), F.col(text) if isinstance(text, str) else text, F.lit(f',{{"_end":{END}}}]'))


def strict_json(text: Column | str, schema: str) -> Column:
    """The one JSON object that ``text`` holds; NULL for anything else, such as text after it.

    The object is read as the first element of an array and a mark as the second;
    the mark is only found there if the object ends where the text ends.  The
    result has the mark's field ``_end`` besides those of ``schema``.
    """
    found = F.from_json(marked(text), f"array<struct<{schema}, _end: int>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(found) == 2) & (F.get(found, 1)["_end"] == END), F.get(found, 0))


def strict_variant(text: Column | str) -> Column:
    """The one JSON value that ``text`` holds as VARIANT; NULL for anything else, such as text after it."""
    found = F.try_parse_json(marked(text))
    ended = (F.try_variant_get(found, "$[1]._end", "int") == END) & F.try_variant_get(found, "$[2]", "variant").isNull()
    return F.when(ended, F.try_variant_get(found, "$[0]", "variant"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT take JSON objects that repeat a key, which are valid; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def field(v: Column, name: str) -> Column:
    """The field as VARIANT, unwrapping a {"value": x} object."""
    raw = F.try_variant_get(v, f"$.{name}", "variant")
    wrapped = F.try_variant_get(raw, "$.value", "variant")
    is_obj = F.schema_of_variant(raw).startswith("OBJECT")
    return F.when(is_obj, wrapped).otherwise(raw)


def as_string(x: Column) -> Column:
    """Text of a scalar VARIANT (numbers rendered as their digits); NULL for JSON null."""
    return F.try_variant_get(x, "$", "string")


def as_double(x: Column) -> Column:
    """Number, or text wholly holding a decimal number, as double; else NULL."""
    kind = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    from_text = F.when(text.rlike(_DECIMAL_TEXT), text.cast("double"))
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(x, "$", "double")) \
        .when(kind == "STRING", from_text)


def as_int(x: Column) -> Column:
    """Integral number (or integral decimal text) as int; fractions and overflow give NULL."""
    d = as_double(x)
    return F.when((d == F.floor(d)) & (F.abs(d) <= F.lit(_INT_MAX)), d.cast("int"))
