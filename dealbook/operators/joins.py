"""Dimension joins for a skewed fact table.

A left join keeps fact rows whose key is NULL, and a hash-partitioned join
sends every one of them to the same task, since NULL hashes to one value. In
sales data that is the largest "key" of all (deals without an account). The
join below adds a second equi-join column: 0 on every dimension row and on
fact rows with a key, and a deterministic hash bucket on fact rows without
one. NULL keys still match nothing, but they now spread over all tasks.

The rest is left to the planner: a broadcast hash join when the dimension's
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (or turns out
small at run time under adaptive execution), else a sort-merge join whose
oversized partitions (a hot account) adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_BUCKETS = 1024


def left_join_dimension(fact: DataFrame, dim: DataFrame, key: str,
                        attributes: Sequence[tuple[str, str]], row_id: str) -> DataFrame:
    """fact LEFT JOIN dim ON fact.key = dim.key, adding the dimension's
    `attributes` as (source column, output name) pairs. Rows without a key are
    spread by the fact's `row_id`, the only column this reads besides. A dimension key listed
    twice yields two rows; NULL and unmatched keys yield NULL attributes."""
    dim_cols = dim.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_dim_key"), F.lit(0).alias("_dim_spread"),
        *[F.col(src).alias(out) for src, out in attributes])
    spread = F.when(F.col(key).isNull(),
                    F.pmod(F.xxhash64(row_id), F.lit(NULL_KEY_BUCKETS))
                    ).otherwise(F.lit(0)).cast("int")
    left = fact.withColumn("_spread", spread)
    cond = (left[key] == dim_cols["_dim_key"]) & (left["_spread"] == dim_cols["_dim_spread"])
    return left.join(dim_cols, cond, "left").drop("_dim_key", "_dim_spread", "_spread")
