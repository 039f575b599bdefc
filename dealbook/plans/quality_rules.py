"""The fifteen CRM quality rules and their reports.

R1-R11 run on the cleaned opportunity rows, R12 on accounts, R13 and R15 on
products, R14 on sales teams. Rules only report: failing rows are never
removed and a failure never stops a run. Each table's rules are evaluated
together in one projection over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.functions.dates import utc_date
from dealbook.functions.numeric import ratio_half_up
from dealbook.operators.quality import (
    SEVERITY_RANK,
    Rule,
    detail_rows,
    missing_parent,
    not_accepted,
    not_positive,
    out_of_order,
    repeated_key,
    required_when,
    summary_counts,
)
from dealbook.plans import reports
from dealbook.plans.cleaning import (
    CLEAN_ACCOUNTS_SQL,
    CLEAN_OPPORTUNITIES_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_SALES_TEAMS_SQL,
    cleaned,
)
from dealbook.plans.snapshot import current
from dealbook.sources.store import job_dir, materialize, write_table

STAGES = ("Prospecting", "Engaging", "Won", "Lost")

RULES = [
    Rule("R1", 1, "opportunities", "opportunity_id", "r1", "Critical",
         "Unique opportunity id", "Opportunity id occurs on more than one row",
         "Keep one row per opportunity id; read the current snapshot for reporting"),
    Rule("R2", 2, "opportunities", "opportunity_id", "r2", "High",
         "Approved deal stage", "Deal stage is missing or not an approved stage",
         "Map the stage to Prospecting, Engaging, Won or Lost at the source"),
    Rule("R3", 3, "opportunities", "opportunity_id", "r3", "Critical",
         "Product exists", "Product is not listed in the product dimension",
         "Add the product to the product list or correct its spelling"),
    Rule("R4", 4, "opportunities", "opportunity_id", "r4", "Critical",
         "Sales agent exists", "Sales agent is not on the sales team roster",
         "Add the agent to the roster or correct the agent name"),
    Rule("R5", 5, "opportunities", "opportunity_id", "r5", "High",
         "Account exists", "Account is not listed in the account dimension",
         "Add the account to the account list or correct its name"),
    Rule("R6", 6, "opportunities", "opportunity_id", "r6", "Medium",
         "Account present", "Opportunity has no account",
         "Fill in the customer account where it is known"),
    Rule("R7", 7, "opportunities", "opportunity_id", "r7", "High",
         "Engage date present", "Engaged or closed deal has no engage date",
         "Record the date the deal entered the Engaging stage"),
    Rule("R8", 8, "opportunities", "opportunity_id", "r8", "Critical",
         "Won deal close date", "Won deal has no close date",
         "Record the close date of every won deal"),
    Rule("R9", 9, "opportunities", "opportunity_id", "r9", "High",
         "Lost deal close date", "Lost deal has no close date",
         "Record the close date of every lost deal"),
    Rule("R10", 10, "opportunities", "opportunity_id", "r10", "Critical",
         "Won deal value positive", "Won deal has a missing, zero or negative close value",
         "Record the closing amount of every won deal"),
    Rule("R11", 11, "opportunities", "opportunity_id", "r11", "High",
         "Close after engage", "Close date is before the engage date",
         "Correct the engage or close date"),
    Rule("R12", 12, "accounts", "account", "r12", "High",
         "Unique account name", "Account name occurs on more than one account row",
         "Merge or rename the repeated account rows"),
    Rule("R13", 13, "products", "product", "r13", "High",
         "Unique product name", "Product name occurs on more than one product row",
         "Keep one price list row per product"),
    Rule("R14", 14, "sales_teams", "sales_agent", "r14", "High",
         "Unique sales agent", "Sales agent occurs on more than one roster row",
         "Keep one roster row per agent with the current team"),
    Rule("R15", 15, "products", "product", "r15", "High",
         "Positive list price", "Product list price is missing, zero or negative",
         "Set a positive list price for the product"),
]

OPPORTUNITY_RULES = [r for r in RULES if r.table == "opportunities"]
FLAG_COLUMNS = [r.flag for r in OPPORTUNITY_RULES]


def flag_opportunities(opps: DataFrame, accounts: DataFrame, products: DataFrame,
                       sales_teams: DataFrame, count_repeats: bool = True) -> DataFrame:
    """All cleaned opportunity rows with the eleven rule flags added, each a
    non-NULL boolean. With `count_repeats` off (where repeats are counted per
    id instead: in a summary or a stream) the repeated-id flag r1 is omitted."""
    stage = F.col("deal_stage")
    # Rules on the row's own values come first and the count of its id last, so
    # that the joins carry few columns when only the flags are asked for.
    df = opps.select(
        "*",
        not_accepted(stage, STAGES).alias("r2"),
        F.col("account").isNull().alias("r6"),
        required_when(F.col("engage_date"), stage.isin("Engaging", "Won", "Lost")).alias("r7"),
        required_when(F.col("close_date"), stage == "Won").alias("r8"),
        required_when(F.col("close_date"), stage == "Lost").alias("r9"),
        not_positive(F.col("close_value"), stage == "Won").alias("r10"),
        out_of_order(F.col("engage_date"), F.col("close_date")).alias("r11"),
    )
    df = missing_parent(df, "product", products, "product", "r3", "opportunity_id")
    df = missing_parent(df, "sales_agent", sales_teams, "sales_agent", "r4", "opportunity_id")
    df = missing_parent(df, "account", accounts, "account", "r5", "opportunity_id")
    if count_repeats:
        df = repeated_key(df, ["opportunity_id"], "r1", counted=opps)
    return df.select(*opps.columns, *[c for c in FLAG_COLUMNS if count_repeats or c != "r1"])


def flag_accounts(accounts: DataFrame) -> DataFrame:
    return repeated_key(accounts, ["account"], "r12")


def flag_products(products: DataFrame) -> DataFrame:
    df = repeated_key(products, ["product"], "r13")
    return df.withColumn("r15", not_positive(F.col("sales_price")))


def flag_sales_teams(sales_teams: DataFrame) -> DataFrame:
    return repeated_key(sales_teams, ["sales_agent"], "r14")


def flagged_tables(spark: SparkSession, source_dir: str, count_repeats: bool = True) -> dict[str, DataFrame]:
    """Each cleaned table with its rule flags; a summary needs no flag on
    repeated opportunities."""
    opps = cleaned(spark, source_dir, "opportunities")
    acc = cleaned(spark, source_dir, "accounts")
    prod = cleaned(spark, source_dir, "products")
    team = cleaned(spark, source_dir, "sales_teams")
    return {
        "opportunities": flag_opportunities(opps, acc, prod, team, count_repeats),
        "accounts": flag_accounts(acc),
        "products": flag_products(prod),
        "sales_teams": flag_sales_teams(team),
    }


def _rules_of(table: str) -> list[Rule]:
    return [r for r in RULES if r.table == table]


def quality_summary(flagged: dict[str, DataFrame]) -> DataFrame:
    """One severity-ranked row per rule, passing rules included."""
    counts = None
    for table, df in flagged.items():
        part = summary_counts(df, _rules_of(table))
        counts = part if counts is None else counts.unionByName(part)

    def lookup(attr: str):
        m = F.create_map(*[x for r in RULES for x in (F.lit(r.rule_id), F.lit(getattr(r, attr)))])
        return m[F.col("rule_id")]

    rank_map = F.create_map(*[x for r in RULES for x in (F.lit(r.rule_id), F.lit(SEVERITY_RANK[r.severity]))])
    num_map = F.create_map(*[x for r in RULES for x in (F.lit(r.rule_id), F.lit(r.number))])
    status = F.when(F.col("failed_count") > 0, "Fail").otherwise("Pass")
    with_meta = counts.select(
        "rule_id", lookup("rule_name").alias("rule_name"), lookup("table").alias("table_name"),
        lookup("severity").alias("severity"), status.alias("status"),
        F.col("failed_count").cast("bigint").alias("failed_count"),
        lookup("recommended_action").alias("recommended_action"),
        rank_map[F.col("rule_id")].alias("_rank"), num_map[F.col("rule_id")].alias("_num"))
    # Fifteen rows: ordering them in one window is bounded work.
    w = Window.orderBy(F.col("status").asc(), F.col("_rank"), F.col("failed_count").desc(), F.col("_num"))
    return with_meta.withColumn("position", F.row_number().over(w).cast("int")).drop("_rank", "_num")


def quality_detail(flagged: dict[str, DataFrame]) -> DataFrame:
    """One row per rule and failing row, across all tables."""
    out = None
    for table, df in flagged.items():
        part = detail_rows(df, _rules_of(table))
        out = part if out is None else out.unionByName(part)
    return out


def opportunity_rule_flags(flagged_opps: DataFrame) -> DataFrame:
    return flagged_opps.select("opportunity_id", "extracted_at", *FLAG_COLUMNS)


def trust_indicators(summary: DataFrame) -> DataFrame:
    """Pass rates per table and severity from the rule summary."""
    return (summary.groupBy("table_name", "severity")
            .agg(F.count(F.lit(1)).alias("rules"),
                 F.count_if(F.col("status") == "Pass").alias("passing_rules"),
                 F.sum("failed_count").cast("bigint").alias("failed_rows"))
            .select("table_name", "severity", "rules", "passing_rules",
                    ratio_half_up(F.col("passing_rules"), F.col("rules"), 4).alias("pass_rate"),
                    "failed_rows"))


def daily_quality_trend(flagged_opps: DataFrame) -> DataFrame:
    """Rule failures per export day (UTC) and rule."""
    day = utc_date(F.col("extracted_at"))
    per_day = flagged_opps.groupBy(day.alias("extract_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f)).alias(f) for f in FLAG_COLUMNS])
    stack = F.inline(F.array(*[
        F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(r.flag).alias("failed_rows"))
        for r in OPPORTUNITY_RULES]))
    return per_day.select("extract_day", "rows", stack).select(
        "extract_day", "rule_id", "rows", "failed_rows",
        ratio_half_up(F.col("failed_rows"), F.col("rows"), 4).alias("failure_rate"))


def kpi_quality_impact(snapshot: DataFrame, accounts: DataFrame, products: DataFrame,
                       sales_teams: DataFrame) -> DataFrame:
    """The headline KPIs without the opportunities that fail rules: without none,
    without those failing a Critical rule, a High one too, and a Medium one too.

    Each opportunity is marked once with its gravest failure. Its enriched rows
    then count at every level above that, in one pass."""
    rules = [r for r in OPPORTUNITY_RULES if r.flag != "r1"]  # the snapshot repeats no id
    flagged = flag_opportunities(snapshot, accounts, products, sales_teams, count_repeats=False)
    worst = F.least(*[F.when(F.col(r.flag), F.lit(SEVERITY_RANK[r.severity])) for r in rules])
    marked = materialize(flagged.withColumn("_worst", F.coalesce(worst, F.lit(len(SEVERITY_RANK) + 1)))
                         .select(*snapshot.columns, "_worst"))
    levels = {0: "none", **{rank: name for name, rank in SEVERITY_RANK.items()
                            if name in {r.severity for r in rules}}}
    ranks = F.array(*[F.lit(rank) for rank in levels])
    kpis = [m for m in reports.EXECUTIVE if m != "opportunities_missing_account"]
    remaining = reports.enrich(marked, accounts, products, sales_teams, keep=["_worst"]).withColumn(
        "_level", F.explode(F.filter(ranks, lambda rank: rank < F.col("_worst"))))
    out = marked.select(F.explode(F.filter(ranks, lambda rank: rank >= F.col("_worst"))).alias("_level")).groupBy(
        "_level").agg(F.count(F.lit(1)).alias("left_out"))
    named = snapshot.sparkSession.createDataFrame(list(levels.items()), "_level int, excluded string")
    return (named.join(out, "_level", "left").join(reports.kpi_report(remaining, ["_level"], kpis), "_level", "left")
            .na.fill(0, ["left_out", "total_opportunities"]).select("excluded", "left_out", *kpis))


def missing_opportunity_ids(clean_opps: DataFrame, failing_path: str) -> DataFrame:
    """Whether every cleaned opportunity row has an id: row_count, failed_count
    and status. The failing rows are stored in full at `failing_path`, also when
    there are none."""
    failing = write_table(clean_opps.where(F.col("opportunity_id").isNull()), failing_path)
    counts = clean_opps.agg(F.count(F.lit(1)).alias("row_count"), F.lit(failing.count()).alias("failed_count"))
    return counts.withColumn("status", F.when(F.col("failed_count") == 0, "Pass").otherwise("Fail"))


# ---------------------------------------------------------------- jobs

def kpi_quality_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs with failing opportunities left out, by severity."""
    return kpi_quality_impact(current(spark, source_dir), cleaned(spark, source_dir, "accounts"),
                              cleaned(spark, source_dir, "products"), cleaned(spark, source_dir, "sales_teams"))


def missing_opportunity_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that every opportunity row has an id."""
    return missing_opportunity_ids(cleaned(spark, source_dir, "opportunities"),
                                   job_dir(spark, source_dir, "missing_opportunity_ids"))


def opportunity_rule_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven opportunity rule flags on every cleaned opportunity row."""
    return opportunity_rule_flags(flagged_tables(spark, source_dir)["opportunities"])


def data_quality_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the fifteen rules and store the ranked summary."""
    summary = quality_summary(flagged_tables(spark, source_dir, count_repeats=False))
    path = job_dir(spark, source_dir, "data_quality_summary")
    return write_table(summary.orderBy("position").coalesce(1), path)


def data_quality_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every failing record of every rule and store the list."""
    detail = quality_detail(flagged_tables(spark, source_dir))
    return write_table(detail, job_dir(spark, source_dir, "data_quality_detail"))


def data_quality_monitor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serve the stored quality summary (building it first if absent)."""
    path = job_dir(spark, source_dir, "data_quality_summary")
    try:
        stored = spark.read.parquet(path)
        stored.schema
    except Exception:
        stored = data_quality_summary_job(spark, source_dir)
    return stored.select("rule_id", "rule_name", "table_name", "severity", "status",
                         "failed_count", "recommended_action")


def quality_trust_indicators_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule pass rates by table and severity."""
    return trust_indicators(quality_summary(flagged_tables(spark, source_dir, count_repeats=False)))


def daily_quality_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunity rule failure rates per export day."""
    return daily_quality_trend(flagged_tables(spark, source_dir)["opportunities"])


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the rule counts and reports over the raw
# tables registered under their own names, for tests.

def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


RULE_FAILURE_COUNTS_SQL = f"""
WITH o AS ({CLEAN_OPPORTUNITIES_SQL}), a AS ({CLEAN_ACCOUNTS_SQL}),
p AS ({CLEAN_PRODUCTS_SQL}), t AS ({CLEAN_SALES_TEAMS_SQL}),
n AS (SELECT opportunity_id, COUNT(*) AS c FROM o GROUP BY opportunity_id)
SELECT 'R1' AS rule_id, (SELECT COALESCE(SUM(c), 0) FROM n WHERE c > 1) AS failed_count
UNION ALL SELECT 'R2', (SELECT COUNT(*) FROM o WHERE deal_stage IS NULL
    OR deal_stage NOT IN ('Prospecting', 'Engaging', 'Won', 'Lost'))
UNION ALL SELECT 'R3', (SELECT COUNT(*) FROM o WHERE product IS NOT NULL
    AND product NOT IN (SELECT product FROM p WHERE product IS NOT NULL))
UNION ALL SELECT 'R4', (SELECT COUNT(*) FROM o WHERE sales_agent IS NOT NULL
    AND sales_agent NOT IN (SELECT sales_agent FROM t WHERE sales_agent IS NOT NULL))
UNION ALL SELECT 'R5', (SELECT COUNT(*) FROM o WHERE account IS NOT NULL
    AND account NOT IN (SELECT account FROM a WHERE account IS NOT NULL))
UNION ALL SELECT 'R6', (SELECT COUNT(*) FROM o WHERE account IS NULL)
UNION ALL SELECT 'R7', (SELECT COUNT(*) FROM o WHERE deal_stage IN ('Engaging', 'Won', 'Lost')
    AND engage_date IS NULL)
UNION ALL SELECT 'R8', (SELECT COUNT(*) FROM o WHERE deal_stage = 'Won' AND close_date IS NULL)
UNION ALL SELECT 'R9', (SELECT COUNT(*) FROM o WHERE deal_stage = 'Lost' AND close_date IS NULL)
UNION ALL SELECT 'R10', (SELECT COUNT(*) FROM o WHERE deal_stage = 'Won'
    AND (close_value IS NULL OR close_value <= 0))
UNION ALL SELECT 'R11', (SELECT COUNT(*) FROM o WHERE close_date < engage_date)
UNION ALL SELECT 'R12', (SELECT COUNT(*) FROM a WHERE account IN
    (SELECT account FROM a GROUP BY account HAVING COUNT(*) > 1))
UNION ALL SELECT 'R13', (SELECT COUNT(*) FROM p WHERE product IN
    (SELECT product FROM p GROUP BY product HAVING COUNT(*) > 1))
UNION ALL SELECT 'R14', (SELECT COUNT(*) FROM t WHERE sales_agent IN
    (SELECT sales_agent FROM t GROUP BY sales_agent HAVING COUNT(*) > 1))
UNION ALL SELECT 'R15', (SELECT COUNT(*) FROM p WHERE sales_price IS NULL OR sales_price <= 0)
"""

_SQL_RULE_CATALOGUE = " UNION ALL ".join(
    f"SELECT {_sql_literal(r.rule_id)} AS rule_id, {r.number} AS num, {_sql_literal(r.rule_name)} AS rule_name, "
    f"{_sql_literal(r.table)} AS table_name, {_sql_literal(r.severity)} AS severity, "
    f"{SEVERITY_RANK[r.severity]} AS sev_rank, {_sql_literal(r.recommended_action)} AS recommended_action"
    for r in RULES)

DATA_QUALITY_SUMMARY_SQL = f"""
SELECT k.rule_id, k.rule_name, k.table_name, k.severity,
       CASE WHEN c.failed_count > 0 THEN 'Fail' ELSE 'Pass' END AS status,
       CAST(c.failed_count AS BIGINT) AS failed_count, k.recommended_action,
       CAST(row_number() OVER (ORDER BY CASE WHEN c.failed_count > 0 THEN 0 ELSE 1 END, k.sev_rank,
                                        c.failed_count DESC, k.num) AS INTEGER) AS position
FROM ({_SQL_RULE_CATALOGUE}) AS k JOIN ({RULE_FAILURE_COUNTS_SQL}) AS c ON k.rule_id = c.rule_id
"""

DATA_QUALITY_MONITOR_SQL = f"""
SELECT rule_id, rule_name, table_name, severity, status, failed_count, recommended_action
FROM ({DATA_QUALITY_SUMMARY_SQL}) AS s
"""

QUALITY_TRUST_INDICATORS_SQL = f"""
SELECT table_name, severity, CAST(COUNT(*) AS BIGINT) AS rules,
       CAST(COUNT(*) FILTER (WHERE status = 'Pass') AS BIGINT) AS passing_rules,
       CAST((2 * COUNT(*) FILTER (WHERE status = 'Pass') * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE)
           / 10000.0 AS pass_rate,
       CAST(SUM(failed_count) AS BIGINT) AS failed_rows
FROM ({DATA_QUALITY_SUMMARY_SQL}) AS s GROUP BY table_name, severity
"""


DAILY_QUALITY_TREND_SQL = f"""
WITH o AS (SELECT *, COUNT(*) OVER (PARTITION BY opportunity_id) AS copies FROM ({CLEAN_OPPORTUNITIES_SQL}) AS c),
f AS (
  SELECT CAST(extracted_at AS DATE) AS extract_day, [
    copies > 1, COALESCE(deal_stage NOT IN ('Prospecting', 'Engaging', 'Won', 'Lost'), true),
    product NOT IN (SELECT product FROM ({CLEAN_PRODUCTS_SQL}) AS p WHERE product IS NOT NULL),
    sales_agent NOT IN (SELECT sales_agent FROM ({CLEAN_SALES_TEAMS_SQL}) AS t WHERE sales_agent IS NOT NULL),
    account NOT IN (SELECT account FROM ({CLEAN_ACCOUNTS_SQL}) AS a WHERE account IS NOT NULL), account IS NULL,
    deal_stage IN ('Engaging', 'Won', 'Lost') AND engage_date IS NULL, deal_stage = 'Won' AND close_date IS NULL,
    deal_stage = 'Lost' AND close_date IS NULL, deal_stage = 'Won' AND COALESCE(close_value <= 0, true),
    close_date < engage_date] AS fails FROM o)
SELECT extract_day, 'R' || rule AS rule_id, COUNT(*) AS rows, COUNT(*) FILTER (fails[rule]) AS failed_rows,
       CAST((COUNT(*) FILTER (fails[rule]) * 20000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS failure_rate
FROM f, range(1, 12) AS r(rule) GROUP BY 1, 2
"""
