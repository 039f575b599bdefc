"""Key integrity between the opportunity fact and its dimensions.

Orphan fact keys, the dimension value an orphan most likely means, repeated
dimension keys that multiply enriched rows, roster agents without deals and
the shape of the sales organisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.text import fold_name
from dealbook.operators.joins import left_join_dimension
from dealbook.plans.cleaning import (
    CLEAN_ACCOUNTS_SQL,
    CLEAN_OPPORTUNITIES_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_SALES_TEAMS_SQL,
    cleaned,
)
from dealbook.plans.snapshot import CURRENT_OPPORTUNITIES_SQL, current, current_opportunities_job
from dealbook.sources.store import job_dir, materialize, write_table

# Fact column -> (dimension table, dimension key column).
FACT_KEYS = {
    "product": ("products", "product"),
    "sales_agent": ("sales_teams", "sales_agent"),
    "account": ("accounts", "account"),
}


def _fact_key_values(fact: DataFrame) -> DataFrame:
    """(key_column, key_value) for every non-NULL key of every fact row, from
    one scan of the fact."""
    pairs = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key_value"))
                      for c in FACT_KEYS])
    return fact.select(F.inline(pairs)).where(F.col("key_value").isNotNull())


def _dimension_key_values(dims: dict[str, DataFrame]) -> DataFrame:
    out = None
    for fact_col, (table, key) in FACT_KEYS.items():
        part = dims[table].select(F.lit(fact_col).alias("key_column"), F.col(key).alias("key_value"))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("key_value").isNotNull()).distinct()


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL fact keys equal to no dimension key, with the number
    of fact rows carrying each."""
    counts = (_fact_key_values(fact).groupBy("key_column", "key_value")
              .agg(F.count(F.lit(1)).alias("opportunity_rows")))
    # An anti join would be moved before the counting, and every fact row would then
    # be sorted by its key, however many rows share it.
    known = _dimension_key_values(dims).withColumn("_known", F.lit(True))
    return counts.join(known, ["key_column", "key_value"], "left").where(F.col("_known").isNull()).drop("_known")


def _dims(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: cleaned(spark, source_dir, t) for t in ("accounts", "products", "sales_teams")}


def orphan_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_keys(cleaned(spark, source_dir, "opportunities"), _dims(spark, source_dir))


def orphan_key_candidates(orphans: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension values whose folded form (lower case, letters and digits
    only) equals an orphan's folded form; an equi-join on the folded name."""
    dim_values = _dimension_key_values(dims).select(
        "key_column", F.col("key_value").alias("candidate_value"),
        fold_name(F.col("key_value")).alias("_fold"))
    keyed = orphans.withColumn("_fold", fold_name(F.col("key_value")))
    return (keyed.join(dim_values, ["key_column", "_fold"])
                 .select("key_column", "key_value", "candidate_value", "opportunity_rows"))


def orphan_key_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    dims = _dims(spark, source_dir)
    return orphan_key_candidates(orphan_keys(cleaned(spark, source_dir, "opportunities"), dims), dims)


def conform_keys(snapshot: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Opportunities with every key that no dimension lists replaced by its
    candidate (see `orphan_key_candidates`), where there is exactly one, and
    repaired_keys, the number replaced. Doing it again changes nothing, since a
    candidate is a listed key."""
    repairs = materialize(
        orphan_key_candidates(orphan_keys(snapshot, dims), dims).groupBy("key_column", "key_value")
        .agg(F.count(F.lit(1)).alias("_candidates"), F.min("candidate_value").alias("_repair"))
        .where(F.col("_candidates") == 1))
    df, columns = snapshot, snapshot.columns
    for key in FACT_KEYS:
        known = repairs.where(F.col("key_column") == key).select(F.col("key_value").alias(key), "_repair")
        df = left_join_dimension(df, known, key, [("_repair", f"_new_{key}")], "opportunity_id")
    return df.select(
        *[F.coalesce(f"_new_{c}", c).alias(c) if c in FACT_KEYS else c for c in columns],
        sum(F.col(f"_new_{key}").isNotNull().cast("int") for key in FACT_KEYS).alias("repaired_keys"))


def conformed_opportunities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the keys of the current snapshot and store the result beside it."""
    snapshot = current_opportunities_job(spark, source_dir)
    return write_table(conform_keys(snapshot, _dims(spark, source_dir)),
                       job_dir(spark, source_dir, "conformed_opportunities"))


def join_fanout_report(snapshot: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension keys listed more than once, with the current opportunities
    they multiply and the extra enriched rows that causes."""
    out = None
    for fact_col, (table, key) in FACT_KEYS.items():
        repeated = (dims[table].where(F.col(key).isNotNull())
                    .groupBy(F.col(key).alias("key_value"))
                    .agg(F.count(F.lit(1)).alias("dimension_rows"))
                    .where(F.col("dimension_rows") > 1))
        opp_counts = (snapshot.where(F.col(fact_col).isNotNull())
                      .groupBy(F.col(fact_col).alias("key_value"))
                      .agg(F.count(F.lit(1)).alias("opportunity_rows")))
        part = (repeated.join(opp_counts, "key_value", "left")
                .select(F.lit(table).alias("dimension"), "key_value", "dimension_rows",
                        F.coalesce("opportunity_rows", F.lit(0)).cast("bigint").alias("opportunity_rows")))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("extra_enriched_rows",
                          F.col("opportunity_rows") * (F.col("dimension_rows") - 1))


def join_fanout_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_fanout_report(current(spark, source_dir), _dims(spark, source_dir))


def _agreed(col: str):
    """The group's value of `col` when all its rows agree (NULL included as a
    value), else NULL."""
    n_rows = F.count(F.lit(1))
    n_set = F.count(col)
    same = (F.count_distinct(col) <= 1) & ((n_set == n_rows) | (n_set == 0))
    return F.when(same, F.max(col))


def agents_without_deals(roster: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Roster agents who own no current opportunity."""
    owners = snapshot.where(F.col("sales_agent").isNotNull()).select("sales_agent").distinct()
    per_agent = (roster.where(F.col("sales_agent").isNotNull()).groupBy("sales_agent")
                 .agg(_agreed("manager").alias("manager"),
                      _agreed("regional_office").alias("regional_office"),
                      F.count(F.lit(1)).alias("roster_rows")))
    return per_agent.join(owners, "sales_agent", "left_anti")


def agents_without_deals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return agents_without_deals(cleaned(spark, source_dir, "sales_teams"), current(spark, source_dir))


def team_structure_summary(roster: DataFrame) -> DataFrame:
    """Managers, agents and roster rows per regional office."""
    return (roster.groupBy("regional_office")
            .agg(F.count_distinct("manager").alias("managers"),
                 F.count_distinct("sales_agent").alias("agents"),
                 F.count(F.lit(1)).alias("roster_rows")))


def team_structure_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_structure_summary(cleaned(spark, source_dir, "sales_teams"))


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements over the raw tables, for tests.

ORPHAN_KEYS_SQL = f"""
WITH o AS ({CLEAN_OPPORTUNITIES_SQL}),
f AS (SELECT 'product' AS key_column, product AS key_value FROM o
      UNION ALL SELECT 'sales_agent', sales_agent FROM o
      UNION ALL SELECT 'account', account FROM o),
d AS (SELECT 'product' AS key_column, product AS key_value FROM ({CLEAN_PRODUCTS_SQL}) AS p
      UNION ALL SELECT 'sales_agent', sales_agent FROM ({CLEAN_SALES_TEAMS_SQL}) AS t
      UNION ALL SELECT 'account', account FROM ({CLEAN_ACCOUNTS_SQL}) AS a)
SELECT key_column, key_value, CAST(COUNT(*) AS BIGINT) AS opportunity_rows
FROM f WHERE key_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.key_column = f.key_column AND d.key_value = f.key_value)
GROUP BY key_column, key_value
"""

TEAM_STRUCTURE_SUMMARY_SQL = f"""
SELECT regional_office, CAST(COUNT(DISTINCT manager) AS BIGINT) AS managers,
       CAST(COUNT(DISTINCT sales_agent) AS BIGINT) AS agents, CAST(COUNT(*) AS BIGINT) AS roster_rows
FROM ({CLEAN_SALES_TEAMS_SQL}) AS t GROUP BY regional_office
"""


def _sql_repair(key: str, dimension: str) -> str:
    fold = r"regexp_replace(lower({}), '[^\p{{L}}\p{{Nd}}]', '', 'g')"
    return f"""(SELECT o.{key}, min(d.{key}) AS repaired
      FROM (SELECT DISTINCT {key} FROM current WHERE {key} IS NOT NULL EXCEPT SELECT {key} FROM ({dimension})) AS o
      JOIN (SELECT DISTINCT {key} FROM ({dimension}) WHERE {key} IS NOT NULL) AS d
        ON {fold.format(f'o.{key}')} = {fold.format(f'd.{key}')}
      GROUP BY 1 HAVING count(*) = 1)"""


CONFORMED_OPPORTUNITIES_SQL = f"""
WITH current AS ({CURRENT_OPPORTUNITIES_SQL})
SELECT opportunity_id, coalesce(a.repaired, c.sales_agent) AS sales_agent, coalesce(p.repaired, c.product) AS product,
       coalesce(k.repaired, c.account) AS account, deal_stage, engage_date, close_date, close_value, extracted_at,
       ingested_at, CAST(count(a.repaired) OVER r + count(p.repaired) OVER r + count(k.repaired) OVER r AS INT) AS repaired_keys
FROM current AS c
LEFT JOIN {_sql_repair('sales_agent', CLEAN_SALES_TEAMS_SQL)} AS a USING (sales_agent)
LEFT JOIN {_sql_repair('product', CLEAN_PRODUCTS_SQL)} AS p USING (product)
LEFT JOIN {_sql_repair('account', CLEAN_ACCOUNTS_SQL)} AS k USING (account)
WINDOW r AS (PARTITION BY opportunity_id)
"""

_SQL_DIMENSION_KEYS = f"""(
  SELECT 'product' AS key_column, 'products' AS dimension, product AS key_value FROM ({CLEAN_PRODUCTS_SQL}) AS p
  UNION ALL SELECT 'sales_agent', 'sales_teams', sales_agent FROM ({CLEAN_SALES_TEAMS_SQL}) AS t
  UNION ALL SELECT 'account', 'accounts', account FROM ({CLEAN_ACCOUNTS_SQL}) AS a)"""
_SQL_FOLD = r"regexp_replace(lower({}), '[^\p{{L}}\p{{Nd}}]', '', 'g')"

ORPHAN_KEY_CANDIDATES_SQL = f"""
SELECT DISTINCT o.key_column, o.key_value, d.key_value AS candidate_value, o.opportunity_rows
FROM ({ORPHAN_KEYS_SQL}) AS o JOIN {_SQL_DIMENSION_KEYS} AS d
  ON o.key_column = d.key_column AND {_SQL_FOLD.format("o.key_value")} = {_SQL_FOLD.format("d.key_value")}
"""

JOIN_FANOUT_REPORT_SQL = f"""
WITH c AS ({CURRENT_OPPORTUNITIES_SQL}),
r AS (SELECT key_column, dimension, key_value, COUNT(*) AS dimension_rows FROM {_SQL_DIMENSION_KEYS} AS d
      WHERE key_value IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1),
n AS (SELECT r.*, (SELECT COUNT(*) FROM c WHERE CASE r.key_column WHEN 'product' THEN c.product
                   WHEN 'account' THEN c.account ELSE c.sales_agent END = r.key_value) AS opportunity_rows FROM r)
SELECT dimension, key_value, dimension_rows, opportunity_rows, opportunity_rows * (dimension_rows - 1) AS extra_enriched_rows
FROM n
"""

AGENTS_WITHOUT_DEALS_SQL = f"""
SELECT sales_agent, CASE WHEN COUNT(DISTINCT COALESCE(manager, chr(1))) = 1 THEN min(manager) END AS manager,
       CASE WHEN COUNT(DISTINCT COALESCE(regional_office, chr(1))) = 1 THEN min(regional_office) END AS regional_office,
       COUNT(*) AS roster_rows
FROM ({CLEAN_SALES_TEAMS_SQL}) AS t
WHERE sales_agent IS NOT NULL AND sales_agent NOT IN (
  SELECT sales_agent FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c WHERE sales_agent IS NOT NULL)
GROUP BY sales_agent
"""
