"""Latest-version and version-history operators for append-only exports.

An export table holds one row per entity per export. These operators rebuild
the current state (newest version per key) and the validity intervals of all
versions. Both shuffle once on the key; keys are entity ids, whose groups are
as small as the number of exports an entity appears in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version_col: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest version_col. Rows tied on
    (key, version_col) must be identical, so any one of them is kept; the
    optional tiebreak columns make the choice deterministic anyway. Rows with
    a NULL version lose to any dated row."""
    order = [F.col(version_col).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def version_history(df: DataFrame, key: str, version_col: str,
                    keep: Sequence[str]) -> DataFrame:
    """One row per key and distinct version: version (1 = oldest), valid_from,
    valid_to (the next version's start, NULL for the last) and is_current,
    plus the version's `keep` columns. Exact repeats count once."""
    # Exact repeats are collapsed first by a grouping on (key, version), which
    # combines copies inside each map task, so even one row copied a million
    # times reaches the shuffle as one row per task. The window then numbers
    # each key's versions and links each to the next.
    w = Window.partitionBy(key).orderBy(version_col)
    one_per_version = (
        df.select(key, version_col, *keep)
          .where(F.col(version_col).isNotNull())
          .groupBy(key, version_col)
          .agg(*[F.first(c).alias(c) for c in keep])
    )
    return (one_per_version
            .withColumn("version", F.row_number().over(w).cast("int"))
            .withColumn("valid_to", F.lead(version_col).over(w))
            .select(key, "version", F.col(version_col).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *keep))
