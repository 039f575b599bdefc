"""Table profiling as distributed aggregates.

A profile reports, per table and column, the table's shape, the column's
missing values and the table's repeated whole rows. One aggregation counts rows
by a 64-bit hash of the whole row and by which of its columns are missing; that
gives the row count and the NULL count of every column. Only rows whose hash
occurs more than once are then grouped on all their columns, so a table's rows
are compared, but not shuffled, as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.sources.store import materialize

PROFILE_SCHEMA = ("table_name string, column_name string, column_position int, "
                  "row_count bigint, column_count int, null_count bigint, duplicate_rows bigint")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of `df`: position from 1, row and column counts,
    NULL count and repeated whole rows (three equal rows give 2)."""
    cols = df.columns
    quoted = [F.col(f"`{c}`") for c in cols]
    # A long has room for 60 columns' missing-value marks.
    chunks = [range(i, min(i + 60, len(cols))) for i in range(0, len(cols), 60)]
    masks = [reduce(lambda a, b: a + b, [quoted[i].isNull().cast("bigint") * (1 << (i % 60)) for i in chunk])
             .alias(f"_mask{j}") for j, chunk in enumerate(chunks)]
    keys = ["_hash", *[f"_mask{j}" for j in range(len(chunks))]]
    groups = df.select(F.xxhash64(*quoted).alias("_hash"), *masks).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Hashes that occur once are counted together. What is left is small, and once
    # it is written the planner knows its size, so it can go to the rows.
    groups = materialize(groups.withColumn("_hash", F.when(F.col("_n") > 1, F.col("_hash")))
                         .groupBy(*keys).agg(F.sum("_n").alias("_n")))
    zero = F.lit(0).cast("bigint")

    def missing(i: int):
        return F.sum(F.when(F.col(f"_mask{i // 60}").bitwiseAND(F.lit(1 << (i % 60))) != 0, F.col("_n")))
    counts = groups.agg(F.sum("_n").alias("_rows"), zero.alias("_dups"),
                        *[missing(i).alias(f"_null{i}") for i in range(len(cols))])
    again = groups.where(F.col("_hash").isNotNull()).select(F.col("_hash").alias("_again"))
    repeats = (df.join(again, F.xxhash64(*[df[f"`{c}`"] for c in cols]) == again["_again"], "left_semi")
               .groupBy(*quoted).agg(F.count(F.lit(1)).alias("_n")).agg(F.sum(F.col("_n") - 1).alias("_dups")))
    totals = counts.unionByName(repeats, allowMissingColumns=True).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in counts.columns])
    per_column = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("column_position"),
                 F.col(f"_null{i}").alias("null_count"))
        for i, c in enumerate(cols)]))
    return totals.select(
        F.lit(name).alias("table_name"), per_column,
        F.col("_rows").cast("bigint").alias("row_count"),
        F.lit(len(cols)).alias("column_count"),
        F.col("_dups").cast("bigint").alias("duplicate_rows"),
    ).select("table_name", "column_name", "column_position", "row_count", "column_count",
             F.col("null_count").cast("bigint").alias("null_count"), "duplicate_rows")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profiles of several tables in one result."""
    out = None
    for name, df in tables.items():
        part = profile_table(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values of a column with their row counts and
    a 1-based position in ascending binary order."""
    from pyspark.sql import Window
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    # One row per distinct value: numbering them is bounded by the value count.
    w = Window.orderBy(col)
    return counts.select(F.row_number().over(w).cast("int").alias("position"), col, "row_count")
