"""Batch reader for folders of binary documents (datasheets, manuals)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_binary_files(spark: SparkSession, folder: str, glob: str = "*.pdf", recursive: bool = True) -> DataFrame:
    """(path, content, modification_time, length) for every file under ``folder`` matching ``glob``.

    Same columns as the datasheets and manuals tables, so the document jobs
    run unchanged on a folder of files.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", str(recursive).lower()).load(folder)
    return files.select("path", "content", F.col("modificationTime").alias("modification_time"), "length")
