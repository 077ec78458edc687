"""Incremental document jobs: datasheet discovery and spec extraction.

Discovery is a binary-file stream over the datasheet folder: each new file
is listed once (path, name, size, time), and a run fails when the folder
holds no file at all.  Spec extraction is a stream over the extraction
output: each document is processed once, rows are stamped with the logic
version that produced them, and a logic change does not re-run consumed
documents - a full refresh into a new version folder does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.plans.datasheets import PARSED_SCHEMA, list_datasheets, parse_models, printed_specs
from shoplake.plans.specs import specs_from_extractions
from shoplake.session import new_folder
from shoplake.sources import stream_table
from shoplake.sources.schemas import SPEC_EXTRACTIONS

SPEC_LOGIC_VERSION = "1"

# Schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _has_files(spark: SparkSession, folder: str, glob: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + glob)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def start_datasheet_discovery(spark: SparkSession, folder: str, output: str, checkpoint: str,
                              glob: str = "*.pdf") -> StreamingQuery:
    """Stream new datasheet files of ``folder`` into a listing table (each file appears once)."""
    if not _has_files(spark, folder, glob):
        raise RuntimeError(f"no datasheet file matching {glob} under {folder}")
    files = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("pathGlobFilter", glob).load(folder)
    listing = list_datasheets(files.select("path", "content", F.col("modificationTime").alias("modification_time"),
                                           "length"))
    return listing.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start(output)


def start_spec_extraction(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          logic_version: str = SPEC_LOGIC_VERSION) -> StreamingQuery:
    """Stream extraction output into the spec table, stamping ``logic_version`` on each row."""
    src = spark.readStream.schema(SPEC_EXTRACTIONS).parquet(landing)
    rows = specs_from_extractions(src).withColumn("logic_version", F.lit(logic_version))
    return rows.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start(output)


def start_parsing(files: DataFrame, root: str) -> StreamingQuery:
    """Stream datasheet files into the table of parsed documents below ``root``."""
    return parse_models(files).writeStream.format("parquet").option("checkpointLocation", f"{root}/parsed-checkpoint") \
        .trigger(availableNow=True).start(f"{root}/parsed")


def start_printed_specs(spark: SparkSession, root: str) -> StreamingQuery:
    """Stream the parsed documents below ``root`` into the table of typed specifications beside them."""
    parsed = spark.readStream.schema(PARSED_SCHEMA).parquet(f"{root}/parsed")
    return printed_specs(parsed).writeStream.format("parquet").option("checkpointLocation", f"{root}/specs-checkpoint") \
        .trigger(availableNow=True).start(f"{root}/specs")


def update_printed_specs(files: DataFrame, root: str) -> DataFrame:
    """Carry all new files of the stream ``files`` through to specifications; returns the whole table.

    Each file is parsed once, also over restarts, and its parsed form is extracted
    once.  With a ``root`` not used before, everything is parsed and extracted again.
    """
    spark = files.sparkSession
    run(start_parsing(files, root))
    run(start_printed_specs(spark, root))
    return spark.read.parquet(f"{root}/specs")


def datasheet_specs_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The specifications printed in all datasheets, read as a stream from its beginning."""
    return update_printed_specs(stream_table(spark, base_dir, "datasheets"), new_folder(spark, "datasheets"))


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
