"""How deals end: each deal's background on the day it was engaged, and the
share of deals won, lost or still open after a number of days.

Both reduce the opportunities to one row per key and day before any window, so
a window holds at most one row per day of the calendar, whatever the share of
deals one account or agent has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.plans.reports import CLOSED_STAGES, OPEN_STAGES
from dealbook.plans.snapshot import CURRENT_OPPORTUNITIES_SQL, current
from dealbook.sources.store import materialize


def _record_before(deals: DataFrame, key: str) -> DataFrame:
    """For each value of `key` and engage date: the deals closed and won before
    that day, and the last day with a win as (day, wins on it, win day before)."""
    stage = F.col("deal_stage")
    ended = F.when(stage.isin(*CLOSED_STAGES), F.col("close_date"))
    events = F.array(F.struct(ended.alias("_day"), (stage == "Won").alias("_win"), F.lit(False).alias("_ask")),
                     F.struct(F.col("engage_date").alias("_day"), F.lit(False).alias("_win"), F.lit(True).alias("_ask")))
    days = (deals.where(F.col(key).isNotNull()).select(key, F.inline(events)).where(F.col("_day").isNotNull())
            .groupBy(key, "_day").agg(F.count_if(~F.col("_ask")).alias("_closed"), F.count_if("_win").alias("_won"),
                                      F.max("_ask").alias("_asked")))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("_won") > 0
    win = F.when(won, F.struct(F.col("_day").alias("day"), F.col("_won").alias("wins"), F.col("_before").alias("before")))
    return (days.withColumn("_before", F.max(F.when(won, F.col("_day"))).over(earlier))
            .select(key, F.col("_day").alias("engage_date"), "_asked",
                    *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}_{key}") for n in ("closed", "won")],
                    F.max(win).over(earlier).alias(f"_win_{key}"))
            .where("_asked").drop("_asked"))


def deal_history_features(snapshot: DataFrame) -> DataFrame:
    """Training rows for deal models: one per engaged opportunity with its outcome
    (won: 1, 0, or NULL while open) and the track record its agent, account and
    product had before the engage date. Only other deals closed before that day
    count, so no row knows its own outcome. A NULL name has no record."""
    # Written once: the deals are read for each record and for the rows themselves.
    deals = materialize(snapshot.select("opportunity_id", "sales_agent", "account", "product", "deal_stage",
                                        "engage_date", "close_date"))
    keys = {"agent": "sales_agent", "account": "account", "product": "product"}
    df = deals.where(F.col("engage_date").isNotNull())
    # Products are few. Once written, their record is known to be small, and no deal is shuffled to meet it.
    df = df.join(materialize(_record_before(deals, "product")), ["product", "engage_date"], "left")
    for key in ("sales_agent", "account"):
        df = df.join(_record_before(deals, key), [key, "engage_date"], "left")
    stage = F.col("deal_stage")
    # Some deals close before they engage; these would find themselves in the record.
    itself = F.coalesce(stage.isin(*CLOSED_STAGES) & (F.col("close_date") < F.col("engage_date")), F.lit(False))
    won_itself = itself & (stage == "Won")

    def others(name: str, key: str, own):
        known = F.coalesce(f"_{name}_{key}", F.lit(0))
        return known - F.when(own & F.col(key).isNotNull(), 1).otherwise(0)
    last = F.col("_win_account")
    alone = won_itself & (last["day"] == F.col("close_date")) & (last["wins"] == 1)
    return df.select(
        "opportunity_id", "engage_date",
        F.when(stage == "Won", 1).when(stage == "Lost", 0).alias("won"),
        *[column for label, key in keys.items() for column in (
            others("closed", key, itself).alias(f"{label}_closed_before"),
            others("won", key, won_itself).alias(f"{label}_won_before"))],
        F.datediff("engage_date", F.when(alone, last["before"]).otherwise(last["day"])).alias("days_since_account_win"))


def deal_outcome_curve(snapshot: DataFrame, as_of_date: str = "2026-06-30") -> DataFrame:
    """Per product, what share of engaged deals is won and what share still open
    after each number of days on which one of its deals ended.

    Deals unfinished on `as_of_date` count as long as they were watched: on each
    day the deals that end are set against those still open then (at_risk), and
    the shares are multiplied up. Closed deals without a closing date, unknown
    stages and negative durations are left out."""
    as_of, stage = F.lit(dt.date.fromisoformat(as_of_date)), F.col("deal_stage")
    ended = stage.isin(*CLOSED_STAGES) & (F.col("close_date") <= as_of)
    unfinished = stage.isin(*OPEN_STAGES) | (stage.isin(*CLOSED_STAGES) & (F.col("close_date") > as_of))
    days = F.when(ended, F.datediff("close_date", "engage_date")).when(unfinished, F.datediff(as_of, F.col("engage_date")))
    per_day = (snapshot.where(F.col("engage_date") <= as_of).withColumn("days", days).where(F.col("days") >= 0)
               .groupBy("product", "days")
               .agg(F.count(F.lit(1)).alias("_deals"), F.count_if(ended & (stage == "Won")).alias("won"),
                    F.count_if(ended & (stage == "Lost")).alias("lost")))
    by_days = Window.partitionBy("product").orderBy("days")
    until = by_days.rowsBetween(Window.unboundedPreceding, 0)
    onwards = by_days.rowsBetween(0, Window.unboundedFollowing)
    still = 1 - (F.col("won") + F.col("lost")) / F.col("at_risk")
    return (per_day.withColumn("at_risk", F.sum("_deals").over(onwards))
            .where(F.col("won") + F.col("lost") > 0)
            .withColumn("open_share", F.product(still).over(until))
            .withColumn("_won", F.col("won") / F.col("at_risk") * F.coalesce(F.lag("open_share").over(by_days), F.lit(1.0)))
            .select("product", "days", "at_risk", "won", "lost", "open_share", F.sum("_won").over(until).alias("won_share")))


# ---------------------------------------------------------------- jobs

def deal_history_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_history_features(current(spark, source_dir))


def deal_outcome_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_outcome_curve(current(spark, source_dir))


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements over the raw tables, for tests.

def _sql_record(label: str, key: str) -> str:
    return f"""
{label} AS (
  SELECT o.opportunity_id, COUNT(*) AS closed, COUNT(*) FILTER (d.deal_stage = 'Won') AS won,
         MAX(d.close_date) FILTER (d.deal_stage = 'Won') AS last_win
  FROM c AS o JOIN c AS d ON o.{key} = d.{key} AND d.close_date < o.engage_date
       AND d.deal_stage IN ('Won', 'Lost') AND d.opportunity_id <> o.opportunity_id GROUP BY 1)"""


DEAL_HISTORY_FEATURES_SQL = f"""
WITH c AS MATERIALIZED ({CURRENT_OPPORTUNITIES_SQL}),{_sql_record("g", "sales_agent")},{_sql_record("a", "account")},
{_sql_record("p", "product")}
SELECT opportunity_id, engage_date, CAST(CASE deal_stage WHEN 'Won' THEN 1 WHEN 'Lost' THEN 0 END AS INTEGER) AS won,
       COALESCE(g.closed, 0) AS agent_closed_before, COALESCE(g.won, 0) AS agent_won_before,
       COALESCE(a.closed, 0) AS account_closed_before, COALESCE(a.won, 0) AS account_won_before,
       COALESCE(p.closed, 0) AS product_closed_before, COALESCE(p.won, 0) AS product_won_before,
       CAST(engage_date - a.last_win AS INTEGER) AS days_since_account_win
FROM c LEFT JOIN g USING (opportunity_id) LEFT JOIN a USING (opportunity_id) LEFT JOIN p USING (opportunity_id)
WHERE engage_date IS NOT NULL
"""

DEAL_OUTCOME_CURVE_SQL = f"""
WITH c AS ({CURRENT_OPPORTUNITIES_SQL}),
d AS (
  SELECT product, deal_stage IN ('Won', 'Lost') AND close_date <= DATE '2026-06-30' AS ended, deal_stage,
         CASE WHEN deal_stage IN ('Won', 'Lost') THEN least(close_date, DATE '2026-06-30')
              WHEN deal_stage IN ('Prospecting', 'Engaging') THEN DATE '2026-06-30' END - engage_date AS days
  FROM c WHERE engage_date <= DATE '2026-06-30' AND NOT (deal_stage IN ('Won', 'Lost') AND close_date IS NULL)),
e AS (
  SELECT product, days, COUNT(*) FILTER (deal_stage = 'Won') AS won, COUNT(*) FILTER (deal_stage = 'Lost') AS lost
  FROM d WHERE ended AND days >= 0 GROUP BY 1, 2),
r AS (SELECT e.*, (SELECT COUNT(*) FROM d WHERE d.product IS NOT DISTINCT FROM e.product AND d.days >= e.days) AS at_risk FROM e),
s AS (SELECT *, product(1 - (won + lost) / at_risk) OVER (PARTITION BY product ORDER BY days) AS open_share FROM r),
t AS (SELECT *, won / at_risk * COALESCE(lag(open_share) OVER (PARTITION BY product ORDER BY days), 1) AS gain FROM s)
SELECT product, CAST(days AS INTEGER) AS days, at_risk, won, lost, open_share,
       SUM(gain) OVER (PARTITION BY product ORDER BY days) AS won_share
FROM t
"""
