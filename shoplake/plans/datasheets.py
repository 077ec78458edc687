"""Datasheet files: listing, parsing into elements, and spec extraction by rules.

Parsing turns each file's text into ordered elements (title, model, spec,
text lines) stamped with the parser version, so a later parser change can
be told apart from the rows it did not produce.  Extraction reads the
elements: every 'Model:' line opens a model, and the spec lines that
follow it (until the next model) fill the seven typed fields.  All of it
is Spark expressions over exploded lines; a file is never handled whole by
Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.functions.text import trim_ws
from shoplake.plans.manuals import utf8_text
from shoplake.plans.specs import product_specs
from shoplake.sources import read_table

PARSER_VERSION = "1.0"

_NUM = r"([0-9]+(?:[.,][0-9]+)?)"

# Line patterns of the datasheets (case-insensitive); group 1 is the value.
MODEL_LINE = r"^\s*Model:\s*(.*?)\s*$"
FIELD_PATTERNS = {
    "voltage_v": rf"(?i)^\s*(?:rated |nominal )?voltage:?\s*{_NUM}\s*V\b",
    "max_torque_nm": rf"(?i)^\s*(?:max(?:imum|\.)? )?torque\b.*?{_NUM}\s*Nm\b",
    "no_load_rpm": r"(?i)^\s*(?:no-load|idle) speed:?\s*(?:[0-9]+\s*-\s*)?([0-9]+)\s*(?:min-1|/min|rpm)",
    "chuck_capacity_mm": rf"(?i)^\s*chuck\b.*?{_NUM}\s*mm\b",
    "weight_kg": rf"(?i)^\s*weight\b.*?{_NUM}\s*kg\b",
    "battery_platform": r"(?i)^\s*(?:system|power source|battery platform):\s*(.*?)\s*$",
}
# A spec line: a label, optional colon, then a number with a unit or a platform value.
SPEC_LINE = r"^\s*([A-Za-z][A-Za-z .()\-]*?)\s*:?\s+([0-9].*|corded.*|[0-9]+V.*)$"


def list_datasheets(files: DataFrame) -> DataFrame:
    """(path, file_name, length, content_bytes, modification_time) of binary files."""
    return files.select(
        "path", F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "length",
        F.octet_length("content").cast("long").alias("content_bytes"), "modification_time")


def datasheet_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the datasheet files; fail when there is none (a staging step went wrong)."""
    files = read_table(spark, base_dir, "datasheets")
    if files.select("path").limit(1).count() == 0:
        raise RuntimeError(f"no datasheet file found under {base_dir}")
    return list_datasheets(files)


def parse_files(files: DataFrame) -> DataFrame:
    """Binary files -> one row per text line element: (path, file_name, element_index, kind, label, text, parser_version)."""
    lines = files.select(
        "path", F.posexplode(F.split(utf8_text(F.col("content")), r"\r?\n")).alias("element_index", "text"))
    text = F.col("text")
    kind = (F.when(F.col("element_index") == 0, "title")
            .when(text.rlike(MODEL_LINE) & text.startswith("Model:"), "model")
            .when(text.rlike(SPEC_LINE), "spec").otherwise("text"))
    label = F.when(kind == "spec", F.regexp_extract(text, SPEC_LINE, 1)) \
        .when(kind == "model", F.lit("Model"))
    return lines.where(F.length(F.trim(text)) > 0).select(
        "path", F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("element_index").cast("int").alias("element_index"), kind.alias("kind"), label.alias("label"),
        "text", F.lit(PARSER_VERSION).alias("parser_version"))


def parse_datasheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasheet files parsed into ordered document elements."""
    return parse_files(read_table(spark, base_dir, "datasheets"))


def _number(text: F.Column, pattern: str) -> F.Column:
    raw = F.regexp_extract(text, pattern, 1)
    return F.when(raw != "", F.regexp_replace(raw, ",", ".").cast("double"))


def extract_from_elements(elements: DataFrame) -> DataFrame:
    """Elements -> one row per model: source_path, model_name and the six spec fields."""
    w = Window.partitionBy("path").orderBy("element_index").rowsBetween(Window.unboundedPreceding, 0)
    seg = elements.where(F.col("kind").isin("model", "spec")).withColumn(
        "_model", F.sum(F.when(F.col("kind") == "model", 1).otherwise(0)).over(w))
    text = F.col("text")
    fields = {
        "model_name": F.when(F.col("kind") == "model", F.regexp_extract(text, MODEL_LINE, 1)),
        "voltage_v": _number(text, FIELD_PATTERNS["voltage_v"]),
        "max_torque_nm": _number(text, FIELD_PATTERNS["max_torque_nm"]),
        "no_load_rpm": _number(text, FIELD_PATTERNS["no_load_rpm"]),
        "chuck_capacity_mm": _number(text, FIELD_PATTERNS["chuck_capacity_mm"]),
        "weight_kg": _number(text, FIELD_PATTERNS["weight_kg"]),
        "battery_platform": F.when(text.rlike(FIELD_PATTERNS["battery_platform"]),
                                   F.regexp_extract(text, FIELD_PATTERNS["battery_platform"], 1)),
    }
    per_line = seg.where(F.col("_model") > 0).select("path", "_model", "element_index",
                                                     *[c.alias(n) for n, c in fields.items()])
    # First value of each field within the model's lines.
    agg = per_line.groupBy("path", "_model").agg(*[
        F.min_by(F.col(n), F.when(F.col(n).isNotNull(), F.col("element_index"))).alias(n) for n in fields])
    return agg.select(
        F.col("path").alias("source_path"), "model_name", "voltage_v", "max_torque_nm",
        F.col("no_load_rpm").cast("int").alias("no_load_rpm"), "chuck_capacity_mm", "weight_kg",
        "battery_platform")


def extract_specs_from_datasheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven typed spec fields per tool model described in each datasheet, by rules."""
    return extract_from_elements(parse_datasheets(spark, base_dir))


#: A parsed datasheet: its models, each with the lines that follow its name.
PARSED_SCHEMA = "path string, parser_version string, models array<struct<model_name: string, text: string>>"

_SPACE = r"[ \t]*"


def _printed(word: str, unit: str) -> F.Column:
    """The number before ``unit`` in the first line that has it and the word; NULL without one."""
    found = F.regexp_extract("text", rf"(?m)^(?=.*(?i:{word})).*?{_NUM}{_SPACE}(?:{unit})", 1)
    return F.nullif(F.regexp_replace(found, ",", "."), F.lit("")).cast("double")


def parse_models(files: DataFrame) -> DataFrame:
    """Datasheet files -> one parsed document each (PARSED_SCHEMA).

    A line "Model: NAME" opens a model, which runs to the next one or the end.
    Bytes that are not text are skipped.
    """
    text = F.regexp_replace(F.translate(utf8_text(F.col("content")), "\ufffd", ""), r"\r\n?", "\n")
    blocks = F.slice(F.split(text, r"(?m)^Model:"), 2, 1 << 30)
    model = lambda b: F.struct(trim_ws(F.substring_index(b, "\n", 1)).alias("model_name"), b.alias("text"))
    return files.select("path", F.lit(PARSER_VERSION).alias("parser_version"), F.transform(blocks, model).alias("models"))


def printed_specs(parsed: DataFrame) -> DataFrame:
    """Parsed documents (PARSED_SCHEMA) -> one row of typed specifications per model."""
    platform = trim_ws(F.regexp_extract("text", r"(?m)^(?:Battery platform|System|Power source):(.*)$", 1))
    return parsed.select(F.col("path").alias("source_path"), F.inline("models")).select(
        "source_path", "model_name", _printed("voltage", r"V\b").alias("voltage_v"), _printed("torque", r"Nm\b").alias("max_torque_nm"),
        _printed("speed", r"rpm\b|min-1|/min\b").cast("int").alias("no_load_rpm"),
        _printed("chuck", r"mm\b").alias("chuck_capacity_mm"), _printed("weight", r"kg\b").alias("weight_kg"),
        F.nullif(platform, F.lit("")).alias("battery_platform"))


#: Fields that the extraction service and the datasheets both state.
SPEC_FIELDS = ["battery_platform", "chuck_capacity_mm", "max_torque_nm", "no_load_rpm", "voltage_v", "weight_kg"]


def compared_specs(extracted: DataFrame, printed: DataFrame) -> DataFrame:
    """Where the extracted specifications of each model differ from the printed ones.

    Both sides have source_path, model_name and SPEC_FIELDS.  Models compare without
    white space around them and in lower case; a side's values of a field are those
    of all its rows of the model.
    """
    rows = extracted.withColumn("_side", F.lit("e")).unionByName(printed.withColumn("_side", F.lit("p")), allowMissingColumns=True)
    values = lambda field, side: F.array_sort(F.collect_set(F.when(F.col("_side") == side, F.col(field)))).alias(f"{side}_{field}")
    models = rows.groupBy("source_path", F.lower(trim_ws(F.col("model_name"))).alias("model")).agg(
        F.bool_or(F.col("_side") == "e").alias("extracted"), F.bool_or(F.col("_side") == "p").alias("printed"),
        *[values(f, side) for f in SPEC_FIELDS for side in "ep"])

    def fields(differs) -> F.Column:
        named = F.array(*[F.when(differs(F.col(f"e_{f}"), F.col(f"p_{f}")), F.lit(f)) for f in SPEC_FIELDS])
        return F.filter(named, lambda f: f.isNotNull())

    return models.select(
        "source_path", "model", "extracted", "printed",
        fields(lambda e, p: (F.size(e) > 0) & (F.size(p) > 0) & (e != p)).alias("wrong_fields"),
        fields(lambda e, p: (F.size(e) == 0) & (F.size(p) > 0)).alias("missing_fields"),
        fields(lambda e, p: (F.size(e) > 0) & (F.size(p) == 0)).alias("invented_fields"))


def extraction_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extraction service's specifications checked against the datasheets."""
    printed = printed_specs(parse_models(read_table(spark, base_dir, "datasheets")))
    return compared_specs(product_specs(spark, base_dir), printed)


DATASHEET_LISTING_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, length, octet_length(content) AS content_bytes,
       timezone('UTC', modification_time) AS modification_time FROM datasheets"""
