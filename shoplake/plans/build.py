"""The build job: materialise the star schema and the chunk table.

Each build goes into a folder of its own, so a failed one leaves the tables of
the last readable, and nothing is overwritten.  ``tables`` selects a subset (a
targeted refresh).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from shoplake.plans import quality
from shoplake.plans.manuals import manual_chunks


def build(spark: SparkSession, base_dir: str, out_dir: str, tables: Iterable[str] | None = None) -> dict[str, str]:
    """Write the selected base tables (all by default) below the new folder ``out_dir``; returns table -> path."""
    frames = dict(quality.base_tables(spark, base_dir))
    frames["manual_chunks"] = manual_chunks(spark, base_dir)
    wanted = list(tables) if tables is not None else list(frames)
    unknown = [t for t in wanted if t not in frames]
    if unknown:
        raise ValueError(f"unknown tables: {', '.join(unknown)}")
    paths = {t: f"{out_dir.rstrip('/')}/{t}" for t in wanted}
    for t, path in paths.items():
        frames[t].write.mode("errorifexists").parquet(path)
    return paths
