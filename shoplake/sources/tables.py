"""Batch readers for the raw tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.schemas import BY_NAME


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table below a data folder (one parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    Filters and projections applied later are pushed into the parquet scan
    by Catalyst, so callers select only the columns they need.
    """
    reader = spark.read
    schema = BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream: each of its files once, whenever it arrives."""
    # As a pattern, the path may be one file as well as a folder.
    return spark.readStream.schema(BY_NAME[name]).parquet(table_path(base_dir, f"{{{name}}}"))
