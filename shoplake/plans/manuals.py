"""Product manuals: chunk table, copies, word counts.

A prepared manual is a JSON document ``{"document": {"contents": [...]},
"error_status": ...}`` whose contents are chunks with an id, the text to
return and the text to embed.  manual_chunks explodes it into one row per
chunk with an id that is stable across reruns: sha256 of the source path,
'-', and the chunk's own id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.functions.keys import stable_chunk_id
from shoplake.functions.text import trim_ws, word_count
from shoplake.functions.variant import allow_repeated_keys, strict_variant
from shoplake.operators.cdc import current_state, snapshot_diff
from shoplake.session import new_folder
from shoplake.sources import read_table

CHUNK_COLUMNS = ["chunk_id", "chunk_to_retrieve", "chunk_to_embed", "source_path"]
#: A change of the published chunk table, with the number of the version that brought it.
CHUNK_FEED = "chunk_id string, chunk_to_retrieve string, chunk_to_embed string, source_path string, change_type string, version long"


def preparation_failed(doc: F.Column) -> F.Column:
    """True when the prepared document is invalid JSON or carries a non-null error_status."""
    err = F.try_variant_get(doc, "$.error_status", "variant")
    return doc.isNull() | (err.isNotNull() & ~F.is_variant_null(err))


def chunks_from_prepared(prepared: DataFrame) -> DataFrame:
    """prepared_manuals rows -> manual_chunks rows (failed documents give none)."""
    allow_repeated_keys(prepared.sparkSession)
    doc = strict_variant("search_document")
    ok = prepared.select("source_path", doc.alias("doc")).where(~preparation_failed(F.col("doc")))
    contents = F.try_variant_get(F.col("doc"), "$.document.contents", "array<variant>")
    exploded = ok.select("source_path", F.explode(contents).alias("c"))
    local_id = F.try_variant_get(F.col("c"), "$.chunk_id", "string")
    return exploded.select(
        stable_chunk_id(F.col("source_path"), local_id).alias("chunk_id"),
        F.try_variant_get(F.col("c"), "$.chunk_to_retrieve", "string").alias("chunk_to_retrieve"),
        F.try_variant_get(F.col("c"), "$.chunk_to_embed", "string").alias("chunk_to_embed"),
        "source_path",
    )


def manual_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manual chunk table."""
    return chunks_from_prepared(read_table(spark, base_dir, "prepared_manuals"))


def publish_chunks(chunks: DataFrame, table: str) -> None:
    """Make ``chunks`` the next version of the chunk table in folder ``table``.

    The table is its own change feed: each version appends the rows that turn the
    one before into it (see CHUNK_FEED), and readers keep the latest of each chunk.
    A stream over the folder follows the changes.  Equal versions append nothing.
    """
    spark = chunks.sparkSession
    feed = chunk_feed(spark, table)
    version = (feed.agg(F.max("version")).first()[0] or 0) + 1
    changes = snapshot_diff(published_chunks(spark, table), chunks, CHUNK_COLUMNS[:1], CHUNK_COLUMNS[1:])
    changes.withColumn("version", F.lit(version).cast("long")).select(feed.columns).write.mode("append").parquet(table)


def chunk_feed(spark: SparkSession, table: str) -> DataFrame:
    """All changes of a published chunk table; none if it was never published."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CHUNK_FEED)
    return spark.read.schema(CHUNK_FEED).parquet(table)


def published_chunks(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a published chunk table."""
    return current_state(chunk_feed(spark, table), CHUNK_COLUMNS[:1], "version", "change_type").select(CHUNK_COLUMNS)


def follow_chunks(spark: SparkSession, table: str) -> DataFrame:
    """The changes of a published chunk table as a stream."""
    return spark.readStream.schema(CHUNK_FEED).parquet(table)


def manual_chunk_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the previous and the current preparation, and return the changes between them."""
    table = new_folder(spark, "manual-chunks")
    for prepared in ("prepared_manuals_previous", "prepared_manuals"):
        publish_chunks(chunks_from_prepared(read_table(spark, base_dir, prepared)), table)
    return chunk_feed(spark, table).where("version = 2").select("chunk_id", "change_type", *CHUNK_COLUMNS[1:])


def clone_chunks(spark: SparkSession, table: str, copies: list[str]) -> None:
    """Publish the newest version of ``table`` in each folder of ``copies``, which from then on have feeds of their own."""
    for copy in copies:
        publish_chunks(published_chunks(spark, table), copy)


def clone_manual_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the chunk table, copy it twice, and return the rows of the last copy."""
    table, *copies = (new_folder(spark, name) for name in ("manual-chunks", "copy-a", "copy-b"))
    publish_chunks(manual_chunks(spark, base_dir), table)
    clone_chunks(spark, table, copies)
    return published_chunks(spark, copies[-1])


def utf8_text(content: F.Column) -> F.Column:
    """Binary content as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def manual_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words (runs of non-whitespace) of every manual, content decoded as UTF-8."""
    manuals = read_table(spark, base_dir, "manuals")
    text = utf8_text(F.col("content"))
    return manuals.select("source_path", word_count(text).alias("words"))


MANUAL_CHUNKS_SQL = """
SELECT sha256(source_path) || '-' || json_extract_string(c, '$.chunk_id') AS chunk_id,
       json_extract_string(c, '$.chunk_to_retrieve') AS chunk_to_retrieve,
       json_extract_string(c, '$.chunk_to_embed') AS chunk_to_embed, source_path
FROM (SELECT source_path, unnest(CAST(json_extract(search_document, '$.document.contents') AS JSON[])) AS c
      FROM prepared_manuals
      WHERE json_valid(search_document)
        AND coalesce(json_type(search_document, '$.error_status'), 'NULL') = 'NULL'
        AND json_type(search_document, '$.document.contents') = 'ARRAY')"""


# Chunking parameters of the manual preparation: words per chunk and words
# shared by consecutive chunks of a section.
CHUNK_WORDS = 150
CHUNK_OVERLAP = 10

# Characters that no reader can show: control characters, and the sign that
# stands for bytes that are not text.
_UNREADABLE = r"[\x{FFFD}\x00-\x08\x0B\x0C\x0E-\x1F\x7F]+"


def section_chunks(manuals: DataFrame, words_per_chunk: int = CHUNK_WORDS,
                   overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Manual files -> one row per chunk: (source_path, title, section, window, chunk_to_retrieve, words).

    A section is a block of lines separated by blank lines: a heading line,
    the model line and the body.  The body is cut into windows of
    ``words_per_chunk`` words, each starting ``words_per_chunk - overlap``
    words after the previous one; the first window of a section carries the
    heading and model lines.
    """
    step = words_per_chunk - overlap
    text = F.regexp_replace(utf8_text(F.col("content")), _UNREADABLE, "")
    docs = manuals.select("source_path", text.alias("text"))
    sections = docs.select("source_path", F.posexplode(F.split("text", r"\n\s*\n")).alias("section", "block"))
    lines = F.split(trim_ws(F.col("block")), r"\n")
    parts = sections.select(
        "source_path", "section", lines.alias("_lines"),
        F.filter(F.split(F.array_join(F.slice(lines, 3, 1 << 30), " "), r"\s+"), lambda w: w != "").alias("_w"))
    parts = parts.where(F.get("_lines", 0) != "")
    n = F.size("_w")
    windows = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil((n - F.lit(overlap)) / F.lit(step)).cast("int") - 1))
    win = parts.select("source_path", "section", "_lines", "_w", F.explode(windows).alias("window"))
    body = F.array_join(F.slice("_w", F.col("window") * step + 1, words_per_chunk), " ")
    header = F.concat_ws("\n", F.slice("_lines", 1, 2))
    retrieve = F.when(F.col("window") == 0, F.concat_ws("\n", header, body)).otherwise(body)
    title = F.first(F.get(F.col("_lines"), 1), ignorenulls=True).over(
        Window.partitionBy("source_path").orderBy("section").rowsBetween(Window.unboundedPreceding,
                                                                         Window.unboundedFollowing))
    return win.select("source_path", title.alias("title"), "section", "window",
                      trim_ws(retrieve).alias("chunk_to_retrieve"),
                      F.slice("_w", F.col("window") * step + 1, words_per_chunk).alias("words"))


def prepare_documents(manuals: DataFrame, words_per_chunk: int = CHUNK_WORDS,
                      overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Manual files -> (source_path, search_document JSON) in the prepared-document shape.

    Documents without any text get error_status 'EMPTY_DOCUMENT' and no contents.
    """
    chunks = section_chunks(manuals, words_per_chunk, overlap).where(F.col("chunk_to_retrieve") != "")
    numbered = chunks.withColumn("chunk_id", (F.row_number().over(
        Window.partitionBy("source_path").orderBy("section", "window")) - 1).cast("int"))
    entry = F.struct(
        "chunk_id", "chunk_to_retrieve",
        F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" manual\n"), F.col("chunk_to_retrieve"))
        .alias("chunk_to_embed"))
    per_doc = numbered.groupBy("source_path").agg(F.array_sort(F.collect_list(entry)).alias("contents"))
    docs = manuals.select("source_path").join(per_doc, "source_path", "left")
    empty = F.col("contents").isNull()
    doc = F.struct(
        F.struct(F.coalesce("contents", F.array().cast(per_doc.schema["contents"].dataType)).alias("contents"))
        .alias("document"),
        F.when(empty, F.lit("EMPTY_DOCUMENT")).alias("error_status"))
    return docs.select("source_path", F.to_json(doc, {"ignoreNullFields": "false"}).alias("search_document"))


def prepare_manuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary manuals turned into prepared search documents (chunks to retrieve and to embed)."""
    return prepare_documents(read_table(spark, base_dir, "manuals"))


def mocked_monthly_sales(spark: SparkSession, max_month_num: int = 12) -> DataFrame:
    """The app prototype's fixed twelve-month sales table, months up to ``max_month_num``.

    Literal rows by design: the prototype shows the page before real data
    is connected.  It reads no table.
    """
    # Month number, month name and mocked sales in EUR.
    rows = [(1, "January", 12000.0), (2, "February", 13500.0), (3, "March", 15800.0), (4, "April", 14200.0),
            (5, "May", 16900.0), (6, "June", 18300.0), (7, "July", 17600.0), (8, "August", 19100.0),
            (9, "September", 20400.0), (10, "October", 21800.0), (11, "November", 24500.0),
            (12, "December", 28900.0)]
    df = spark.createDataFrame(rows, "month_num int, month_name string, sales_eur double")
    return df.where(F.col("month_num") <= F.lit(int(max_month_num))).orderBy("month_num")
