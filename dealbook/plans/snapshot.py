"""The current opportunity snapshot and the version history behind it.

The export table holds every version of every opportunity. Reports read the
current snapshot: per opportunity_id the version with the greatest
extracted_at, whenever it arrived. The history keeps every version with its
validity interval for trend and transition analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.operators.latest import latest_per_key, version_history
from dealbook.plans.cleaning import CLEAN_OPPORTUNITIES_SQL, cleaned
from dealbook.sources.store import job_dir, write_table

HISTORY_COLUMNS = ["deal_stage", "sales_agent", "account", "close_value"]


def current_snapshot(clean_opps: DataFrame) -> DataFrame:
    """Newest cleaned version of each opportunity (late but older rows never
    replace a newer one; exact repeats collapse)."""
    return latest_per_key(clean_opps, "opportunity_id", "extracted_at", tiebreak=["ingested_at"])


def current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazily computed current snapshot of a raw export folder."""
    return current_snapshot(cleaned(spark, source_dir, "opportunities"))


def current_opportunities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the current snapshot and store it, replacing any earlier one."""
    return write_table(current(spark, source_dir), job_dir(spark, source_dir, "current_opportunities"))


def stage_history(clean_opps: DataFrame) -> DataFrame:
    """Version history of every opportunity with validity intervals."""
    return version_history(clean_opps, "opportunity_id", "extracted_at", HISTORY_COLUMNS)


def opportunity_stage_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the version history and store it, replacing any earlier one."""
    hist = stage_history(cleaned(spark, source_dir, "opportunities"))
    return write_table(hist, job_dir(spark, source_dir, "opportunity_stage_history"))


def stage_transitions(history: DataFrame) -> DataFrame:
    """Counts of moves between stages from one version to the next; equal
    stages count and NULL is a stage like any other."""
    from pyspark.sql import Window
    w = Window.partitionBy("opportunity_id").orderBy("version")
    pairs = (history
             .withColumn("to_stage", F.lead("deal_stage").over(w))
             .withColumn("has_next", F.lead("version").over(w).isNotNull())
             .where("has_next")
             .select("opportunity_id", F.col("deal_stage").alias("from_stage"), "to_stage"))
    return (pairs.groupBy("from_stage", "to_stage")
                 .agg(F.count(F.lit(1)).alias("transitions"),
                      F.count_distinct("opportunity_id").alias("opportunities")))


def stage_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage-to-stage transition counts over the export history."""
    return stage_transitions(stage_history(cleaned(spark, source_dir, "opportunities")))


# Reference DuckDB statement of the current snapshot, for tests.
CURRENT_OPPORTUNITIES_SQL = f"""
SELECT * FROM ({CLEAN_OPPORTUNITIES_SQL}) AS cleaned
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY extracted_at DESC, ingested_at) = 1
"""

OPPORTUNITY_STAGE_HISTORY_SQL = f"""
SELECT opportunity_id, CAST(row_number() OVER w AS INTEGER) AS version, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current,
       deal_stage, sales_agent, account, close_value
FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM ({CLEAN_OPPORTUNITIES_SQL}) AS c) AS c
WINDOW w AS (PARTITION BY opportunity_id ORDER BY extracted_at)
"""
STAGE_TRANSITIONS_SQL = f"""
WITH h AS ({OPPORTUNITY_STAGE_HISTORY_SQL})
SELECT a.deal_stage AS from_stage, b.deal_stage AS to_stage, COUNT(*) AS transitions,
       COUNT(DISTINCT a.opportunity_id) AS opportunities
FROM h AS a JOIN h AS b ON a.opportunity_id = b.opportunity_id AND b.version = a.version + 1 GROUP BY 1, 2
"""
