"""Approximate summaries for very large books.

Distinct accounts per agent use HyperLogLog++ sketches and cycle-length
quantiles use Spark's Greenwald-Khanna style percentile sketch; both merge
partial sketches map-side, so memory per group stays fixed however many
rows a hot agent or product carries. Heavy accounts are found with an exact
map-side-combined count, which is cheap and meets any approximation bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.plans.snapshot import current

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# agent well within a 10% error and nearly all within 5%.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.9)


def approx_distinct_accounts_per_agent(snapshot: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    # A sketch takes about 13 KB. Dealt out by agent first, a task holds those of its
    # own agents, not of all; each account then counts once however many deals it has.
    pairs = snapshot.select("sales_agent", "account").distinct().repartition("sales_agent")
    return (pairs.groupBy("sales_agent")
            .agg(F.approx_count_distinct("account", rsd).cast("double").alias("approx_accounts")))


def approx_days_to_close_quantiles(snapshot: DataFrame, quantiles=QUANTILES,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    stage = F.col("deal_stage")
    closed = (snapshot.where(stage.isin("Won", "Lost") & F.col("engage_date").isNotNull()
                             & F.col("close_date").isNotNull())
              .withColumn("days", F.datediff("close_date", "engage_date")))
    per_product = closed.groupBy("product").agg(
        F.percentile_approx("days", list(quantiles), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                         F.col("_q").alias("approx_days"))
    return (per_product.select("product", F.inline(pairs))
            .select("product", "quantile", F.col("approx_days").cast("int").alias("approx_days")))


def heavy_accounts(snapshot: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least `share` of all current opportunities."""
    total = snapshot.count()
    counts = (snapshot.where(F.col("account").isNotNull()).groupBy("account")
              .agg(F.count(F.lit(1)).alias("approx_rows")))
    return counts.where(F.col("approx_rows") >= F.lit(share * total))


def approx_distinct_accounts_per_agent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_accounts_per_agent(current(spark, source_dir))


def approx_days_to_close_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_days_to_close_quantiles(current(spark, source_dir))


def approx_heavy_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_accounts(current(spark, source_dir))
