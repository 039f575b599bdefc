"""Time-based sales reports over the current snapshot and the version history.

Monthly and quarterly trends, engagement cohorts, agent rankings, running and
trailing revenue, sales-cycle distributions, first wins and the month-end
open book. Windows are partitioned by a business key (agent, office) or run
over one row per calendar day or month, never over raw rows unpartitioned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.functions.dates import MICROS_PER_DAY, month_start, quarter_start, utc_date
from dealbook.functions.numeric import money_parts, money_total, money_value, ratio_half_up
from dealbook.operators.median import group_medians
from dealbook.plans.cleaning import CLEAN_OPPORTUNITIES_SQL, cleaned
from dealbook.plans.reports import (
    ENRICHED_OPPORTUNITIES_SQL,
    OPEN_STAGES,
    SALES_PERFORMANCE_SQL,
    enriched,
    sales_performance,
)
from dealbook.plans.snapshot import CURRENT_OPPORTUNITIES_SQL, current, stage_history



def _won():
    return F.col("deal_stage") == "Won"


def _lost():
    return F.col("deal_stage") == "Lost"


def _closed_with_dates(snapshot: DataFrame) -> DataFrame:
    return (snapshot.where((_won() | _lost()) & F.col("engage_date").isNotNull() & F.col("close_date").isNotNull())
                    .withColumn("days", F.datediff("close_date", "engage_date")))


def stalled_open_deals(snapshot: DataFrame, as_of_date: str = "2026-06-30",
                       stall_days: int = 365) -> DataFrame:
    """Engaging deals whose engagement began more than `stall_days` before
    `as_of_date`."""
    as_of = F.lit(dt.date.fromisoformat(as_of_date))
    days_open = F.datediff(as_of, F.col("engage_date"))
    return (snapshot.where((F.col("deal_stage") == "Engaging") & F.col("engage_date").isNotNull()
                           & (F.col("engage_date") <= as_of) & (days_open > stall_days))
                    .select("opportunity_id", "sales_agent", "account", "product", "engage_date",
                            days_open.cast("int").alias("days_open")))


def monthly_closed_won_revenue(snapshot: DataFrame) -> DataFrame:
    return (snapshot.where(_won() & F.col("close_date").isNotNull())
            .groupBy(month_start(F.col("close_date")).alias("close_month"))
            .agg(F.count(F.lit(1)).alias("won_opportunities"),
                 money_total(F.col("close_value")).alias("closed_won_revenue")))


def revenue_as_reported(clean_opps: DataFrame) -> DataFrame:
    """The monthly closed-won report as it stood at the first of each month, from
    the month after the first row landed to the month after the last.

    A report knows the rows that landed before its date, and takes the newest
    version of each opportunity among them. So a version counts from the first
    report after it landed until the first that knows a newer one. Versions are
    added up by that range of reports and by closing month, and only these totals,
    whose number depends on the months alone, are repeated for each report."""
    landed = F.add_months(month_start(utc_date(F.col("ingested_at"))), 1)
    newer = (Window.partitionBy("opportunity_id").orderBy(F.col("extracted_at").desc_nulls_last(), "ingested_at")
             .rowsBetween(Window.unboundedPreceding, -1))
    counted = _won() & F.col("close_date").isNotNull()
    ranges = (clean_opps.where(F.col("ingested_at").isNotNull())
              .select("opportunity_id", "extracted_at", "ingested_at", landed.alias("first_report"), "close_value",
                      F.when(counted, month_start(F.col("close_date"))).alias("close_month"))
              .withColumn("next_report", F.min("first_report").over(newer)))
    totals = (ranges.groupBy("close_month", "first_report", "next_report")
              .agg(F.count(F.lit(1)).alias("_n"), money_parts(F.col("close_value")).alias("_rev"))
              .withColumn("_last", F.max("first_report").over(Window.partitionBy())))
    until = F.coalesce(F.add_months("next_report", -1), F.col("_last"))
    return (totals.where(F.col("close_month").isNotNull() & (F.col("first_report") <= until))
            .select(F.explode(F.sequence("first_report", until, F.expr("interval 1 month"))).alias("report_date"),
                    "close_month", "_n", "_rev")
            .groupBy("report_date", "close_month")
            .agg(F.sum("_n").alias("won_opportunities"),
                 money_value(F.sum("_rev.exact"), F.sum("_rev.large")).alias("closed_won_revenue")))


def stage_velocity(history: DataFrame, stages: Sequence[str] = OPEN_STAGES) -> DataFrame:
    """How many opportunities have been in each of `stages` and left it, and the
    median of the days they spent there, separate stays added up. An opportunity
    has left a stage when its latest version has another one, or none."""
    stay = F.unix_micros("valid_to") - F.unix_micros("valid_from")
    per_deal = history.groupBy("opportunity_id").agg(
        F.max(F.when(F.col("is_current"), F.col("deal_stage"))).alias("_now"),
        *[F.sum(F.when(F.col("deal_stage") == s, stay)).alias(f"_in{i}") for i, s in enumerate(stages)])
    stays = per_deal.select("_now", F.inline(F.array(*[
        F.struct(F.lit(s).alias("deal_stage"), F.col(f"_in{i}").alias("_micros")) for i, s in enumerate(stages)])))
    left = stays.where(F.col("_micros").isNotNull() & ~F.col("_now").eqNullSafe(F.col("deal_stage")))
    medians = group_medians(left, "deal_stage", "_micros", 3_600_000_000)
    named = history.sparkSession.createDataFrame([(s,) for s in stages], "deal_stage string")
    return named.join(medians, "deal_stage", "left").select(
        "deal_stage", F.coalesce("count", F.lit(0)).alias("opportunities"),
        (F.col("median") / MICROS_PER_DAY).alias("median_days"))


def agent_pipeline_coverage(enriched_df: DataFrame, as_of_date: str = "2026-06-30",
                            window_days: int = 365) -> DataFrame:
    """Each agent's open pipeline value, closed-won revenue of the `window_days`
    days up to `as_of_date`, and the first over the second (NULL where there is no
    revenue)."""
    as_of = F.lit(dt.date.fromisoformat(as_of_date))
    recent = F.col("close_date").between(F.date_sub(as_of, window_days - 1), as_of)
    per_agent = enriched_df.groupBy("sales_agent").agg(
        F.sum("is_open").cast("bigint").alias("open_opportunities"),
        money_parts(F.when(F.col("is_open") == 1, F.col("estimated_opportunity_value"))).alias("_open"),
        money_parts(F.when((F.col("is_won") == 1) & recent, F.col("close_value"))).alias("_won"))

    def whole(parts: str):
        return F.coalesce(F.col(f"{parts}.exact").cast("double"), F.lit(0.0)) + F.coalesce(f"{parts}.large", F.lit(0.0))
    return per_agent.select(
        "sales_agent", "open_opportunities",
        *[F.coalesce(money_value(F.col(f"{p}.exact"), F.col(f"{p}.large")), F.lit(0.0)).alias(name)
          for p, name in (("_open", "open_pipeline_value"), ("_won", "trailing_won_revenue"))],
        F.when(whole("_won") > 0, whole("_open") / whole("_won")).alias("coverage_ratio"))


def quarterly_win_rate_by_office(enriched_df: DataFrame) -> DataFrame:
    won, lost = F.sum("is_won"), F.sum("is_lost")
    return (enriched_df.where(((F.col("is_won") == 1) | (F.col("is_lost") == 1))
                              & F.col("close_date").isNotNull())
            .groupBy("regional_office", quarter_start(F.col("close_date")).alias("close_quarter"))
            .agg(won.cast("bigint").alias("won_opportunities"),
                 lost.cast("bigint").alias("lost_opportunities"),
                 ratio_half_up(won, won + lost, 4).alias("win_rate")))


def engage_cohort_conversion(snapshot: DataFrame) -> DataFrame:
    stage = F.col("deal_stage")
    return (snapshot.where(F.col("engage_date").isNotNull())
            .groupBy(month_start(F.col("engage_date")).alias("engage_month"))
            .agg(F.count(F.lit(1)).alias("opportunities"),
                 F.count_if(stage == "Won").alias("won"),
                 F.count_if(stage == "Lost").alias("lost"),
                 F.count_if(stage.isin("Prospecting", "Engaging")).alias("still_open"))
            .withColumn("conversion_rate", ratio_half_up(F.col("won"), F.col("opportunities"), 4)))


def agent_rank_in_office(perf: DataFrame) -> DataFrame:
    """Competition rank of each agent row by closed-won revenue within its
    office; NULL revenue ranks last. Partitioned by office, one row per
    agent."""
    w = Window.partitionBy("regional_office").orderBy(F.col("closed_won_revenue").desc_nulls_last())
    return perf.select("regional_office", "sales_agent", "manager", "closed_won_revenue",
                       F.rank().over(w).cast("int").alias("office_rank"))


def running_revenue_by_agent(snapshot: DataFrame) -> DataFrame:
    """Daily closed-won revenue per agent and its running total. The window
    runs over one row per agent and day, partitioned by agent."""
    daily = (snapshot.where(_won() & F.col("close_date").isNotNull() & F.col("close_value").isNotNull())
             .groupBy("sales_agent", "close_date")
             .agg(money_parts(F.col("close_value")).alias("_day")))
    w = (Window.partitionBy("sales_agent").orderBy("close_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("sales_agent", "close_date",
                        money_value(F.col("_day.exact"), F.col("_day.large")).alias("day_revenue"),
                        money_value(F.sum("_day.exact").over(w), F.sum("_day.large").over(w)).alias("cumulative_revenue"))


def rolling_won_revenue_30d(snapshot: DataFrame) -> DataFrame:
    """Trailing 30-day won deals and revenue for each day with a won close.
    Rows are first reduced to one per calendar day, so the window holds one
    row per day of the calendar, whatever the data volume."""
    daily = (snapshot.where(_won() & F.col("close_date").isNotNull() & F.col("close_value").isNotNull())
             .groupBy("close_date")
             .agg(F.count(F.lit(1)).alias("_n"), money_parts(F.col("close_value")).alias("_rev"))
             .withColumn("_day", F.unix_date("close_date")))
    w = Window.orderBy("_day").rangeBetween(-29, 0)
    return daily.select("close_date",
                        F.sum("_n").over(w).cast("bigint").alias("won_opportunities_30d"),
                        money_value(F.sum("_rev.exact").over(w), F.sum("_rev.large").over(w)).alias("revenue_30d"))


def days_to_close_distribution(snapshot: DataFrame) -> DataFrame:
    closed = _closed_with_dates(snapshot)
    bucket = (F.floor(F.col("days") / 7) * 7).cast("int")
    return (closed.groupBy(bucket.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("deals"), F.count_if(_won()).alias("won_deals")))


def median_days_to_close_by_product(snapshot: DataFrame) -> DataFrame:
    """Exact median cycle length per product. `median` keeps a count per
    distinct value of the group, so its memory follows the number of distinct
    cycle lengths, not the number of deals."""
    return (_closed_with_dates(snapshot).groupBy("product")
            .agg(F.count(F.lit(1)).alias("closed_deals"),
                 F.median("days").cast("double").alias("median_days")))


def account_first_win(snapshot: DataFrame) -> DataFrame:
    per_account = (snapshot.where(F.col("account").isNotNull()).groupBy("account")
                   .agg(F.min("engage_date").alias("first_engage_date"),
                        F.min(F.when(_won(), F.col("close_date"))).alias("first_won_date"),
                        F.count_if(_won()).alias("won_opportunities")))
    return per_account.select(
        "account", "first_engage_date", "first_won_date",
        F.datediff("first_won_date", "first_engage_date").cast("int").alias("days_to_first_win"),
        "won_opportunities")


def month_end_open_book(history: DataFrame) -> DataFrame:
    """Deals open and won at each month end, from the version in force at the
    following midnight UTC. Each version is expanded to the month ends it
    covers (no pairing of versions with a calendar)."""
    spark = history.sparkSession
    bounds = history.agg(F.min(utc_date(F.col("valid_from"))).alias("lo"),
                         F.max(utc_date(F.col("valid_from"))).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "month_end date, opportunities bigint, "
                                         "open_opportunities bigint, won_opportunities bigint")
    first_month, last_month = bounds["lo"].replace(day=1), bounds["hi"].replace(day=1)
    # A version is in force at month end m (t = m + 1 day, 00:00 UTC) when
    # date(valid_from) <= m and date(valid_to) > m.
    start = utc_date(F.col("valid_from"))
    stop = F.when(F.col("valid_to").isNull(), F.last_day(F.lit(last_month))) \
        .otherwise(F.date_sub(utc_date(F.col("valid_to")), 1))
    first_m = F.trunc(F.last_day(start), "month")
    last_m = F.when(F.last_day(stop) == stop, F.trunc(stop, "month")).otherwise(
        F.add_months(F.trunc(stop, "month"), -1))
    months = F.when(first_m <= last_m, F.sequence(first_m, last_m, F.expr("interval 1 month")))
    stage = F.col("deal_stage")
    covered = (history.select("opportunity_id", "deal_stage", F.explode(months).alias("_m"))
               .groupBy(F.last_day("_m").alias("month_end"))
               .agg(F.count(F.lit(1)).alias("opportunities"),
                    F.count_if(stage.isin("Prospecting", "Engaging")).alias("open_opportunities"),
                    F.count_if(stage == "Won").alias("won_opportunities")))
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first_month), F.lit(last_month),
                                                          F.expr("interval 1 month"))).alias("_m")) \
        .select(F.last_day("_m").alias("month_end"))
    zero = F.lit(0).cast("bigint")
    return (calendar.join(covered, "month_end", "left")
            .select("month_end",
                    F.coalesce("opportunities", zero).alias("opportunities"),
                    F.coalesce("open_opportunities", zero).alias("open_opportunities"),
                    F.coalesce("won_opportunities", zero).alias("won_opportunities")))


# ---------------------------------------------------------------- jobs

def stalled_open_deals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stalled_open_deals(current(spark, source_dir))


def monthly_closed_won_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_closed_won_revenue(current(spark, source_dir))


def revenue_as_reported_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_as_reported(cleaned(spark, source_dir, "opportunities"))


def stage_velocity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_velocity(stage_history(cleaned(spark, source_dir, "opportunities")))


def agent_pipeline_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return agent_pipeline_coverage(enriched(spark, source_dir))


def quarterly_win_rate_by_office_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarterly_win_rate_by_office(enriched(spark, source_dir))


def engage_cohort_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return engage_cohort_conversion(current(spark, source_dir))


def agent_rank_in_office_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return agent_rank_in_office(sales_performance(enriched(spark, source_dir)))


def running_revenue_by_agent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_revenue_by_agent(current(spark, source_dir))


def rolling_won_revenue_30d_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_won_revenue_30d(current(spark, source_dir))


def days_to_close_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return days_to_close_distribution(current(spark, source_dir))


def median_days_to_close_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return median_days_to_close_by_product(current(spark, source_dir))


def account_first_win_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_first_win(current(spark, source_dir))


def month_end_open_book_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_end_open_book(stage_history(cleaned(spark, source_dir, "opportunities")))


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements over the raw tables, for tests.

_SQL_CLOSED = (f"SELECT *, datediff('day', engage_date, close_date) AS days FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c "
               "WHERE deal_stage IN ('Won', 'Lost') AND engage_date IS NOT NULL AND close_date IS NOT NULL")

MONTHLY_CLOSED_WON_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', close_date) AS DATE) AS close_month, CAST(COUNT(*) AS BIGINT) AS won_opportunities,
       CAST(round(SUM(CAST(close_value AS DECIMAL(38,10))), 2) AS DOUBLE) AS closed_won_revenue
FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c WHERE deal_stage = 'Won' AND close_date IS NOT NULL GROUP BY 1
"""

DAYS_TO_CLOSE_DISTRIBUTION_SQL = f"""
SELECT CAST(7 * floor(days / 7) AS INTEGER) AS bucket_start, CAST(COUNT(*) AS BIGINT) AS deals,
       CAST(COUNT(*) FILTER (WHERE deal_stage = 'Won') AS BIGINT) AS won_deals
FROM ({_SQL_CLOSED}) AS k GROUP BY 1
"""

MEDIAN_DAYS_TO_CLOSE_BY_PRODUCT_SQL = f"""
SELECT product, CAST(COUNT(*) AS BIGINT) AS closed_deals, CAST(median(days) AS DOUBLE) AS median_days
FROM ({_SQL_CLOSED}) AS k GROUP BY product
"""

STALLED_OPEN_DEALS_SQL = f"""
SELECT opportunity_id, sales_agent, account, product, engage_date,
       CAST(datediff('day', engage_date, DATE '2026-06-30') AS INTEGER) AS days_open
FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c
WHERE deal_stage = 'Engaging' AND engage_date IS NOT NULL AND engage_date <= DATE '2026-06-30'
  AND datediff('day', engage_date, DATE '2026-06-30') > 365
"""

ACCOUNT_FIRST_WIN_SQL = f"""
SELECT account, MIN(engage_date) AS first_engage_date,
       MIN(CASE WHEN deal_stage = 'Won' THEN close_date END) AS first_won_date,
       CAST(datediff('day', MIN(engage_date), MIN(CASE WHEN deal_stage = 'Won' THEN close_date END)) AS INTEGER)
           AS days_to_first_win,
       CAST(COUNT(*) FILTER (WHERE deal_stage = 'Won') AS BIGINT) AS won_opportunities
FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c WHERE account IS NOT NULL GROUP BY account
"""

ENGAGE_COHORT_CONVERSION_SQL = f"""
SELECT CAST(date_trunc('month', engage_date) AS DATE) AS engage_month, CAST(COUNT(*) AS BIGINT) AS opportunities,
       CAST(COUNT(*) FILTER (WHERE deal_stage = 'Won') AS BIGINT) AS won,
       CAST(COUNT(*) FILTER (WHERE deal_stage = 'Lost') AS BIGINT) AS lost,
       CAST(COUNT(*) FILTER (WHERE deal_stage IN ('Prospecting', 'Engaging')) AS BIGINT) AS still_open,
       CAST((2 * COUNT(*) FILTER (WHERE deal_stage = 'Won') * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE)
           / 10000.0 AS conversion_rate
FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c WHERE engage_date IS NOT NULL GROUP BY 1
"""


REVENUE_AS_REPORTED_SQL = f"""
WITH c AS ({CLEAN_OPPORTUNITIES_SQL}),
dates AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(ingested_at)) + INTERVAL 1 MONTH,
                                     INTERVAL 1 MONTH)) AS DATE) AS report_date FROM c),
known AS (
  SELECT report_date, c.* FROM dates JOIN c ON c.ingested_at < CAST(report_date AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY report_date, opportunity_id ORDER BY extracted_at DESC) = 1)
SELECT report_date, CAST(date_trunc('month', close_date) AS DATE) AS close_month, count(*) AS won_opportunities,
       CAST(round(sum(CAST(close_value AS DECIMAL(28,10))), 2) AS DOUBLE) AS closed_won_revenue
FROM known WHERE deal_stage = 'Won' AND close_date IS NOT NULL GROUP BY 1, 2
"""

STAGE_VELOCITY_SQL = f"""
WITH v AS (SELECT DISTINCT opportunity_id, extracted_at, deal_stage FROM ({CLEAN_OPPORTUNITIES_SQL}) AS c),
h AS (
  SELECT *, lead(extracted_at) OVER w AS valid_to, last_value(deal_stage) OVER (PARTITION BY opportunity_id
         ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest
  FROM v WINDOW w AS (PARTITION BY opportunity_id ORDER BY extracted_at)),
d AS (
  SELECT deal_stage, opportunity_id, sum(epoch_us(valid_to) - epoch_us(extracted_at)) / 86400000000.0 AS days
  FROM h WHERE latest IS DISTINCT FROM deal_stage GROUP BY 1, 2)
SELECT s.deal_stage, count(opportunity_id) AS opportunities, median(days) AS median_days
FROM (VALUES ('Prospecting'), ('Engaging')) AS s(deal_stage) LEFT JOIN d USING (deal_stage) GROUP BY 1
"""


_SQL_WON_DAYS = f"""(SELECT * FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c
  WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND close_value IS NOT NULL)"""

RUNNING_REVENUE_BY_AGENT_SQL = f"""
SELECT sales_agent, close_date, CAST(round(day, 2) AS DOUBLE) AS day_revenue,
       CAST(round(SUM(day) OVER (PARTITION BY sales_agent ORDER BY close_date), 2) AS DOUBLE) AS cumulative_revenue
FROM (SELECT sales_agent, close_date, SUM(CAST(close_value AS DECIMAL(28,10))) AS day
      FROM {_SQL_WON_DAYS} AS w GROUP BY 1, 2) AS d
"""

ROLLING_WON_REVENUE_30D_SQL = f"""
WITH w AS {_SQL_WON_DAYS}
SELECT d.close_date, COUNT(*) AS won_opportunities_30d,
       CAST(round(SUM(CAST(close_value AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue_30d
FROM (SELECT DISTINCT close_date FROM w) AS d JOIN w ON w.close_date BETWEEN d.close_date - 29 AND d.close_date
GROUP BY 1
"""

AGENT_RANK_IN_OFFICE_SQL = f"""
WITH p AS ({SALES_PERFORMANCE_SQL})
SELECT regional_office, sales_agent, manager, closed_won_revenue,
       CAST(1 + (SELECT COUNT(*) FROM p AS q WHERE q.regional_office IS NOT DISTINCT FROM p.regional_office
                 AND q.closed_won_revenue > COALESCE(p.closed_won_revenue, '-inf'::DOUBLE)) AS INTEGER) AS office_rank
FROM p
"""

QUARTERLY_WIN_RATE_BY_OFFICE_SQL = f"""
SELECT regional_office, CAST(date_trunc('quarter', close_date) AS DATE) AS close_quarter,
       SUM(is_won) AS won_opportunities, SUM(is_lost) AS lost_opportunities,
       CAST((SUM(is_won) * 20000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS win_rate
FROM ({ENRICHED_OPPORTUNITIES_SQL}) AS e WHERE is_won + is_lost = 1 AND close_date IS NOT NULL GROUP BY 1, 2
"""
