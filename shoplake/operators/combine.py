"""Combine one-row aggregates without joining them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row.

    The frames are stacked (each contributes its own columns, NULL
    elsewhere) and folded with ``max``, which picks each column's only
    value.  Unlike a join of the frames there is no cartesian product
    and no shuffle of anything but one row per frame.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row_frames)
    cols = []
    for frame in one_row_frames:
        cols.extend(frame.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
