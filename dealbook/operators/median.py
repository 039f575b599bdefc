"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(df: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """Columns `group`, count and median: the middle of each group's non-NULL
    whole-number values, or the mean of the two middle ones.

    Values are first counted in bins of `width`. Only the one or two bins that
    hold a group's middle are then looked at value by value, so no task sorts or
    holds a whole group; `width` should leave few distinct values in a bin."""
    values = df.where(F.col(value).isNotNull()).select(group, F.col(value).alias("_value"))
    values = values.withColumn("_bin", F.floor(F.col("_value") / width))
    up_to = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = (values.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
            .withColumns({"_end": F.sum("_n").over(up_to), "count": F.sum("_n").over(Window.partitionBy(group))})
            .withColumns({"_low": F.expr("(count + 1) div 2"), "_high": F.expr("count div 2 + 1")})
            .where((F.col("_end") >= F.col("_low")) & (F.col("_end") - F.col("_n") < F.col("_high"))))
    within = Window.partitionBy(group, "_bin").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    named = bins.select(F.col(group).alias("_group"), F.col("_bin").alias("_of"), (F.col("_end") - F.col("_n")).alias("_start"),
                        "count", "_low", "_high")
    ranked = (values.join(named, values[group].eqNullSafe(named["_group"]) & (values["_bin"] == named["_of"]))
              .groupBy(group, "_bin", "_value", "_start", "count", "_low", "_high").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_end", F.col("_start") + F.sum("_n").over(within)))

    def at(rank: str):
        return F.max(F.when((F.col("_end") >= F.col(rank)) & (F.col("_end") - F.col("_n") < F.col(rank)), F.col("_value")))
    return ranked.groupBy(group, "count").agg(((at("_low") + at("_high")) / 2).alias("median"))
