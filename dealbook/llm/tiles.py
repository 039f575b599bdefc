"""Exact all-against-all comparison in tiles, for groups of any size.

Rows that may match share a group. Small groups are compared within one task;
a larger group is cut into chunks, and every pair of chunks becomes a task of
its own, so no task grows with the largest group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_chunk_pairs(rows: DataFrame, group: str, row_id: str, chunk_rows: int) -> DataFrame:
    """Repeat the rows of groups larger than `chunk_rows` so that any two of
    them meet in one chunk pair. Adds chunk (the row's own) and pair (an array
    of the two chunks compared); both are 0 for a small group."""
    large = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk_rows)
             .select(group, F.ceil(F.col("_n") / chunk_rows).cast("int").alias("_chunks")))
    chunks = F.coalesce("_chunks", F.lit(1))
    partner = F.explode(F.sequence(F.lit(0), chunks - 1))
    return (rows.join(large, group, "left")
            .withColumn("chunk", F.pmod(F.xxhash64(row_id), chunks).cast("int"))
            .withColumn("_partner", partner)
            .withColumn("pair", F.array(F.least("chunk", "_partner"), F.greatest("chunk", "_partner")))
            .drop("_chunks", "_partner"))


def spread(key: Column | str, parts: int) -> Column:
    """Task number of a key among `parts` tasks."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of rows a[i] and b[i]. `label` holds the smallest row of
    each row's set and is changed in place."""
    while len(a):
        x, y = label[a], label[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up
