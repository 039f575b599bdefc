"""Enriched opportunities and the KPI reports built on them.

Every measure is defined once as a Column and reused by every report, so the
executive summary, the agent, product, manager, office, account and sector
reports and the team roll-up all agree by construction. Aggregations are hash
aggregates with a partial (map-side) phase, so a hot account or agent is
combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.numeric import money_mean, money_parts, money_total, money_value, ratio_half_up
from dealbook.operators.joins import left_join_dimension
from dealbook.plans.cleaning import (
    CLEAN_ACCOUNTS_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_SALES_TEAMS_SQL,
    cleaned,
)
from dealbook.plans.snapshot import CURRENT_OPPORTUNITIES_SQL, current

ENRICHED_COLUMNS = [
    "opportunity_id", "sales_agent", "manager", "regional_office", "product", "series",
    "sales_price", "account", "sector", "account_revenue", "account_employees",
    "office_location", "deal_stage", "engage_date", "close_date", "close_value",
    "is_won", "is_lost", "is_open", "is_missing_account", "days_to_close",
    "estimated_opportunity_value",
]

OPEN_STAGES = ("Prospecting", "Engaging")
CLOSED_STAGES = ("Won", "Lost")


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def enrich(snapshot: DataFrame, accounts: DataFrame, products: DataFrame,
           sales_teams: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Current opportunities with team, product and account attributes, stage
    flags, days to close and estimated value. Left joins keep every
    opportunity; a dimension key listed twice multiplies its rows. Further columns
    of the snapshot named in `keep` come last."""
    # Accounts, the largest dimension, come first: once they are too many to
    # broadcast, the join shuffles opportunities, which are still narrow then.
    df = left_join_dimension(snapshot, accounts, "account",
                             [("sector", "sector"), ("revenue", "account_revenue"),
                              ("employees", "account_employees"),
                              ("office_location", "office_location")], "opportunity_id")
    df = left_join_dimension(df, sales_teams, "sales_agent",
                             [("manager", "manager"), ("regional_office", "regional_office")], "opportunity_id")
    df = left_join_dimension(df, products, "product",
                             [("series", "series"), ("sales_price", "sales_price")], "opportunity_id")
    stage = F.col("deal_stage")
    return df.select(
        *[c for c in ENRICHED_COLUMNS[:16]],
        _flag(stage == "Won").alias("is_won"),
        _flag(stage == "Lost").alias("is_lost"),
        _flag(stage.isin(*OPEN_STAGES)).alias("is_open"),
        _flag(F.col("account").isNull()).alias("is_missing_account"),
        F.datediff("close_date", "engage_date").alias("days_to_close"),
        F.coalesce("close_value", "sales_price").alias("estimated_opportunity_value"),
        *keep,
    )


def enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazily enriched current snapshot of a raw export folder."""
    return enrich(current(spark, source_dir), cleaned(spark, source_dir, "accounts"),
                  cleaned(spark, source_dir, "products"), cleaned(spark, source_dir, "sales_teams"))


def enriched_opportunities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched opportunity view over a raw export folder."""
    return enriched(spark, source_dir)


# ---------------------------------------------------------------- measures

def _won_count() -> Column:
    return F.sum("is_won")


def _lost_count() -> Column:
    return F.sum("is_lost")


def measure(name: str) -> Column:
    """One KPI as an aggregate Column over enriched rows."""
    won, lost = _won_count(), _lost_count()
    closed = F.col("is_won") + F.col("is_lost") > 0
    days = F.when(closed, F.col("days_to_close"))
    defs = {
        "total_opportunities": F.count(F.lit(1)),
        "won_opportunities": won,
        "lost_opportunities": lost,
        "open_opportunities": F.sum("is_open"),
        "closed_won_revenue": money_total(
            F.when(F.col("is_won") == 1, F.col("close_value")).otherwise(F.lit(0.0))),
        "estimated_open_pipeline_value": money_total(
            F.when(F.col("is_open") == 1, F.col("estimated_opportunity_value")).otherwise(F.lit(0.0))),
        "win_rate": ratio_half_up(won, won + lost, 4),
        "avg_days_to_close": ratio_half_up(F.sum(days), F.count(days), 2),
        "opportunities_missing_account": F.sum("is_missing_account"),
    }
    col = defs[name]
    if name.endswith("_opportunities") or name == "opportunities_missing_account":
        col = col.cast("bigint")
    return col.alias(name)


SEVEN = ["total_opportunities", "won_opportunities", "lost_opportunities", "open_opportunities",
         "closed_won_revenue", "win_rate", "avg_days_to_close"]
EXECUTIVE = ["total_opportunities", "won_opportunities", "lost_opportunities",
             "open_opportunities", "closed_won_revenue", "estimated_open_pipeline_value",
             "win_rate", "avg_days_to_close", "opportunities_missing_account"]


def kpi_report(enriched_df: DataFrame, by: list[str], measures: list[str]) -> DataFrame:
    """The given measures per group of `by` (NULLs form groups)."""
    aggs = [measure(m) for m in measures]
    if not by:
        return enriched_df.agg(*aggs)
    return enriched_df.groupBy(*by).agg(*aggs)


def executive_summary(enriched_df: DataFrame) -> DataFrame:
    return kpi_report(enriched_df, [], EXECUTIVE)


def sales_performance(enriched_df: DataFrame) -> DataFrame:
    return kpi_report(enriched_df, ["sales_agent", "manager", "regional_office"], SEVEN)


def product_performance(enriched_df: DataFrame) -> DataFrame:
    return kpi_report(enriched_df, ["product", "series"], SEVEN)


def manager_performance(enriched_df: DataFrame) -> DataFrame:
    return kpi_report(enriched_df, ["manager", "regional_office"], SEVEN)


def regional_performance(enriched_df: DataFrame) -> DataFrame:
    return kpi_report(enriched_df, ["regional_office"],
                      ["total_opportunities", "won_opportunities", "lost_opportunities",
                       "open_opportunities", "closed_won_revenue",
                       "estimated_open_pipeline_value", "win_rate", "avg_days_to_close"])


def account_performance(enriched_df: DataFrame) -> DataFrame:
    return kpi_report(enriched_df, ["account", "sector"], SEVEN)


def sector_performance(enriched_df: DataFrame) -> DataFrame:
    aggs = [measure(m) for m in SEVEN]
    return (enriched_df.groupBy("sector")
            .agg(F.count_distinct("account").alias("accounts"), *aggs))


def kpi_rollup_by_team(enriched_df: DataFrame) -> DataFrame:
    """KPIs at agent, manager, office and grand-total level in one pass
    (a ROLLUP), with `level` telling rolled-up columns from data NULLs."""
    keys = ["regional_office", "manager", "sales_agent"]
    ms = ["total_opportunities", "won_opportunities", "lost_opportunities",
          "closed_won_revenue", "win_rate"]
    rolled = enriched_df.rollup(*keys).agg(
        *[measure(m) for m in ms],
        F.grouping_id(*keys).alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0)).cast("int")
    return rolled.select(level.alias("level"), *keys, *ms)


def stage_analysis(enriched_df: DataFrame) -> DataFrame:
    """Rows, share of rows and estimated value per deal stage."""
    from pyspark.sql import Window
    est = F.col("estimated_opportunity_value")
    per_stage = enriched_df.groupBy("deal_stage").agg(
        F.count(F.lit(1)).alias("opportunities"),
        money_parts(est).alias("_sum"),
        F.count(est).alias("_n"))
    total = F.sum("opportunities").over(Window.partitionBy())
    return per_stage.select(
        "deal_stage",
        "opportunities",
        ratio_half_up(F.col("opportunities"), total, 4).alias("share_of_rows"),
        money_value(F.col("_sum.exact"), F.col("_sum.large")).alias("estimated_value"),
        money_mean(F.col("_sum"), F.col("_n")).alias("avg_estimated_value"))


def deal_size_summary(enriched_df: DataFrame) -> DataFrame:
    """Total pipeline value and average won deal size, one row."""
    won_value = F.when(F.col("is_won") == 1, F.col("close_value"))
    return enriched_df.agg(
        money_total(F.col("estimated_opportunity_value")).alias("total_pipeline_value"),
        F.count(won_value).alias("won_deals_with_value"),
        money_mean(money_parts(won_value), F.count(won_value)).alias("average_deal_size"))


def sector_series_revenue(enriched_df: DataFrame) -> DataFrame:
    """Won deals and closed-won revenue per (sector, series)."""
    return (enriched_df.where(F.col("is_won") == 1)
            .groupBy("sector", "series")
            .agg(F.count(F.lit(1)).alias("won_opportunities"),
                 money_total(F.col("close_value")).alias("closed_won_revenue")))


def top_accounts_by_revenue(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The n accounts with the highest closed-won revenue, ranked 1..n
    (as shown, in cents; ties broken by account name in binary order)."""
    from pyspark.sql import Window
    won = F.col("deal_stage") == "Won"
    per_account = (snapshot.where(F.col("account").isNotNull())
                   .groupBy("account")
                   .agg(F.coalesce(money_total(F.when(won, F.col("close_value"))), F.lit(0.0)).alias("_rev"),
                        F.sum(F.when(won, 1).otherwise(0)).cast("bigint").alias("won_opportunities")))
    # The ranking window sees one row per account; a global top-n is the
    # feature here, and Spark plans it as a per-partition top-n before a single
    # small merge.
    top = per_account.orderBy(F.col("_rev").desc(), F.col("account").asc()).limit(n)
    w = Window.orderBy(F.col("_rev").desc(), F.col("account").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account",
                      F.col("_rev").alias("closed_won_revenue"),
                      "won_opportunities")


RECONCILED = ["total_opportunities", "won_opportunities", "lost_opportunities",
              "open_opportunities", "closed_won_revenue"]


def report_reconciliation(executive: DataFrame, agents: DataFrame, products: DataFrame) -> DataFrame:
    """Whether the agent and product reports add up to the executive summary,
    per measure. The three reports are stacked in long form and reduced in
    one aggregate; revenue may differ by half a cent per report row."""
    def long_form(df: DataFrame, source: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                          for m in RECONCILED])
        return df.select(F.lit(source).alias("source"), F.inline(cells))

    stacked = (long_form(executive, "executive").unionByName(long_form(agents, "agent"))
               .unionByName(long_form(products, "product")))
    src = F.col("source")
    per_measure = stacked.groupBy("measure").agg(
        F.max(F.when(src == "executive", F.col("value"))).alias("executive_value"),
        F.sum(F.when(src == "agent", F.coalesce("value", F.lit(0.0)))).alias("agent_sum"),
        F.sum(F.when(src == "product", F.coalesce("value", F.lit(0.0)))).alias("product_sum"),
        F.count_if(src == "agent").alias("_agent_rows"),
        F.count_if(src == "product").alias("_product_rows"))
    expected = F.coalesce("executive_value", F.lit(0.0))
    agent_sum = F.coalesce("agent_sum", F.lit(0.0))
    product_sum = F.coalesce("product_sum", F.lit(0.0))
    is_money = F.col("measure") == "closed_won_revenue"
    agrees = F.when(
        is_money,
        (F.abs(agent_sum - expected) <= F.col("_agent_rows") * 0.005)
        & (F.abs(product_sum - expected) <= F.col("_product_rows") * 0.005),
    ).otherwise((agent_sum == expected) & (product_sum == expected))
    return per_measure.select("measure", "executive_value", agent_sum.alias("agent_sum"),
                              product_sum.alias("product_sum"), agrees.alias("agrees"))


# ---------------------------------------------------------------- jobs

def executive_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs over the enriched current snapshot."""
    return executive_summary(enriched(spark, source_dir))


def sales_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per sales agent with manager and office."""
    return sales_performance(enriched(spark, source_dir))


def product_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per product and series."""
    return product_performance(enriched(spark, source_dir))


def manager_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per manager and office."""
    return manager_performance(enriched(spark, source_dir))


def regional_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs and open pipeline value per regional office."""
    return regional_performance(enriched(spark, source_dir))


def account_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per customer account and sector."""
    return account_performance(enriched(spark, source_dir))


def sector_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs and distinct accounts per customer sector."""
    return sector_performance(enriched(spark, source_dir))


def kpi_rollup_by_team_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs rolled up agent, manager, office, total."""
    return kpi_rollup_by_team(enriched(spark, source_dir))


def stage_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breakdown of the book by deal stage."""
    return stage_analysis(enriched(spark, source_dir))


def deal_size_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total pipeline value and average won deal size."""
    return deal_size_summary(enriched(spark, source_dir))


def sector_series_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won deals and revenue per customer sector and product series."""
    return sector_series_revenue(enriched(spark, source_dir))


def report_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that agent and product reports add up to the executive summary."""
    enr = enriched(spark, source_dir)
    return report_reconciliation(executive_summary(enr), sales_performance(enr), product_performance(enr))


def top_accounts_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten accounts by closed-won revenue."""
    return top_accounts_by_revenue(current(spark, source_dir))


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the enriched view and the KPI reports over
# the raw tables registered under their own names. Ratios are rounded half up
# in integer arithmetic; money is summed as DECIMAL(38,10).

ENRICHED_OPPORTUNITIES_SQL = f"""
SELECT c.opportunity_id, c.sales_agent, t.manager, t.regional_office, c.product, p.series,
       p.sales_price, c.account, a.sector, a.revenue AS account_revenue,
       a.employees AS account_employees, a.office_location, c.deal_stage, c.engage_date,
       c.close_date, c.close_value,
       CAST(CASE WHEN c.deal_stage = 'Won' THEN 1 ELSE 0 END AS INTEGER) AS is_won,
       CAST(CASE WHEN c.deal_stage = 'Lost' THEN 1 ELSE 0 END AS INTEGER) AS is_lost,
       CAST(CASE WHEN c.deal_stage IN ('Prospecting', 'Engaging') THEN 1 ELSE 0 END AS INTEGER) AS is_open,
       CAST(CASE WHEN c.account IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_missing_account,
       CAST(datediff('day', c.engage_date, c.close_date) AS INTEGER) AS days_to_close,
       COALESCE(c.close_value, p.sales_price) AS estimated_opportunity_value
FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c
LEFT JOIN ({CLEAN_SALES_TEAMS_SQL}) AS t ON c.sales_agent = t.sales_agent
LEFT JOIN ({CLEAN_PRODUCTS_SQL}) AS p ON c.product = p.product
LEFT JOIN ({CLEAN_ACCOUNTS_SQL}) AS a ON c.account = a.account
"""


def _sql_ratio(num: str, den: str, scale: int) -> str:
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * "
            f"CAST((2 * abs({num}) * {scale} + ({den})) // (2 * ({den})) AS DOUBLE) / {scale}.0 END)")


_SQL_WON, _SQL_LOST = "SUM(is_won)", "SUM(is_lost)"
_SQL_MEASURES = {
    "total_opportunities": "CAST(COUNT(*) AS BIGINT)",
    "won_opportunities": f"CAST({_SQL_WON} AS BIGINT)",
    "lost_opportunities": f"CAST({_SQL_LOST} AS BIGINT)",
    "open_opportunities": "CAST(SUM(is_open) AS BIGINT)",
    "closed_won_revenue": "CAST(round(SUM(CASE WHEN is_won = 1 THEN CAST(close_value AS DECIMAL(38,10)) "
                          "ELSE 0 END), 2) AS DOUBLE)",
    "estimated_open_pipeline_value": "CAST(round(SUM(CASE WHEN is_open = 1 THEN "
                                     "CAST(estimated_opportunity_value AS DECIMAL(38,10)) ELSE 0 END), 2) AS DOUBLE)",
    "win_rate": _sql_ratio(_SQL_WON, f"{_SQL_WON} + {_SQL_LOST}", 10000),
    "avg_days_to_close": _sql_ratio("SUM(CASE WHEN is_won + is_lost > 0 THEN days_to_close END)",
                                    "COUNT(CASE WHEN is_won + is_lost > 0 THEN days_to_close END)", 100),
    "opportunities_missing_account": "CAST(SUM(is_missing_account) AS BIGINT)",
}


def _sql_report(keys: list[str], measures: list[str]) -> str:
    cols = ", ".join(keys + [f"{_SQL_MEASURES[m]} AS {m}" for m in measures])
    group = f" GROUP BY {', '.join(keys)}" if keys else ""
    return f"SELECT {cols} FROM ({ENRICHED_OPPORTUNITIES_SQL}) AS e{group}"


EXECUTIVE_SUMMARY_SQL = _sql_report([], EXECUTIVE)
SALES_PERFORMANCE_SQL = _sql_report(["sales_agent", "manager", "regional_office"], SEVEN)
PRODUCT_PERFORMANCE_SQL = _sql_report(["product", "series"], SEVEN)
MANAGER_PERFORMANCE_SQL = _sql_report(["manager", "regional_office"], SEVEN)
ACCOUNT_PERFORMANCE_SQL = _sql_report(["account", "sector"], SEVEN)
REGIONAL_PERFORMANCE_SQL = _sql_report(
    ["regional_office"],
    ["total_opportunities", "won_opportunities", "lost_opportunities", "open_opportunities",
     "closed_won_revenue", "estimated_open_pipeline_value", "win_rate", "avg_days_to_close"])
SECTOR_PERFORMANCE_SQL = (
    "SELECT sector, CAST(COUNT(DISTINCT account) AS BIGINT) AS accounts, "
    + ", ".join(f"{_SQL_MEASURES[m]} AS {m}" for m in SEVEN)
    + f" FROM ({ENRICHED_OPPORTUNITIES_SQL}) AS e GROUP BY sector")
SECTOR_SERIES_REVENUE_SQL = f"""
SELECT sector, series, CAST(COUNT(*) AS BIGINT) AS won_opportunities,
       CAST(round(SUM(CAST(close_value AS DECIMAL(38,10))), 2) AS DOUBLE) AS closed_won_revenue
FROM ({ENRICHED_OPPORTUNITIES_SQL}) AS e WHERE is_won = 1 GROUP BY sector, series
"""
TOP_ACCOUNTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rev DESC, account) AS INTEGER) AS rank, account,
       CAST(round(rev, 2) AS DOUBLE) AS closed_won_revenue, won_opportunities
FROM (SELECT account,
             COALESCE(SUM(CASE WHEN deal_stage = 'Won' THEN CAST(close_value AS DECIMAL(38,10)) END), 0) AS rev,
             CAST(COUNT(CASE WHEN deal_stage = 'Won' THEN 1 END) AS BIGINT) AS won_opportunities
      FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c WHERE account IS NOT NULL GROUP BY account) AS a
ORDER BY rev DESC, account LIMIT 10
"""

_SQL_ESTIMATED = "CAST(round(SUM(CAST(estimated_opportunity_value AS DECIMAL(38,10))), 2) AS DOUBLE)"


def _sql_mean(value: str) -> str:
    """Mean of amounts in whole cents, rounded half up."""
    cents = f"SUM(CAST({value} * 100 AS HUGEINT))"
    return f"CAST(({cents} * 2 + COUNT({value})) // (2 * COUNT({value})) AS DOUBLE) / 100"


STAGE_ANALYSIS_SQL = f"""
SELECT deal_stage, COUNT(*) AS opportunities,
       {_sql_ratio("COUNT(*)", "SUM(COUNT(*)) OVER ()", 10000)} AS share_of_rows, {_SQL_ESTIMATED} AS estimated_value,
       {_sql_mean("estimated_opportunity_value")} AS avg_estimated_value
FROM ({ENRICHED_OPPORTUNITIES_SQL}) AS e GROUP BY deal_stage
"""
DEAL_SIZE_SUMMARY_SQL = f"""
SELECT {_SQL_ESTIMATED} AS total_pipeline_value, COUNT(won_value) AS won_deals_with_value,
       {_sql_mean("won_value")} AS average_deal_size
FROM (SELECT *, CASE WHEN is_won = 1 THEN close_value END AS won_value FROM ({ENRICHED_OPPORTUNITIES_SQL}) AS e) AS e
"""
REPORT_RECONCILIATION_SQL = "\nUNION ALL ".join(f"""
SELECT '{m}' AS measure, CAST(x.{m} AS DOUBLE) AS executive_value, a.total AS agent_sum, p.total AS product_sum,
       abs(a.total - x.{m}) <= a.slack AND abs(p.total - x.{m}) <= p.slack AS agrees
FROM ({EXECUTIVE_SUMMARY_SQL}) AS x, {", ".join(f"""
     (SELECT CAST(SUM(COALESCE({m}, 0)) AS DOUBLE) AS total, {0.005 if m == "closed_won_revenue" else 0} * COUNT(*) AS slack
      FROM ({sql}) AS r) AS {name}""" for name, sql in (("a", SALES_PERFORMANCE_SQL), ("p", PRODUCT_PERFORMANCE_SQL)))}
""" for m in RECONCILED)
