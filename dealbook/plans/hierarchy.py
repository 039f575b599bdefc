"""Corporate structure of the customer accounts.

Accounts may name a parent company. These jobs resolve each account's top
parent, roll closed-won revenue up to it, group accounts linked by any parent
relation, and find account names that are probably the same company written
differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.numeric import money_parts, money_value
from dealbook.operators.graph import connected_components, resolve_chains
from dealbook.operators.similarity import similar_pairs
from dealbook.plans.cleaning import cleaned
from dealbook.plans.snapshot import current
from dealbook.sources.store import materialize


def account_parents(accounts: DataFrame) -> DataFrame:
    """One row per distinct account name with its parent: the smallest
    non-NULL subsidiary_of among its rows, in binary order, or NULL."""
    return (accounts.where(F.col("account").isNotNull())
            .groupBy("account").agg(F.min("subsidiary_of").alias("parent")))


def ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Each account's top parent company, the steps to reach it, whether it is
    a known account, and whether the chain runs into a cycle."""
    resolved = resolve_chains(account_parents(accounts), node="account", parent="parent")
    return resolved.select(F.col("node").alias("account"), F.col("ultimate").alias("ultimate_parent"),
                           "depth", F.col("known").alias("parent_known"), "in_cycle")


def group_revenue_rollup(parents: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Closed-won revenue of current opportunities rolled up to each top
    parent; accounts in a cycle belong to no group."""
    members = parents.where(F.col("ultimate_parent").isNotNull()).select("account", "ultimate_parent")
    won = (snapshot.where((F.col("deal_stage") == "Won") & F.col("account").isNotNull())
           .groupBy("account")
           .agg(F.count(F.lit(1)).alias("_won"), money_parts(F.col("close_value")).alias("_rev")))
    per_member = members.join(won, "account", "left")
    return (per_member.groupBy("ultimate_parent")
            .agg(F.count(F.lit(1)).alias("member_accounts"),
                 F.coalesce(F.sum("_won"), F.lit(0)).cast("bigint").alias("won_opportunities"),
                 F.coalesce(money_value(F.sum("_rev.exact"), F.sum("_rev.large")), F.lit(0.0))
                 .alias("closed_won_revenue")))


def corporate_groups(accounts: DataFrame) -> DataFrame:
    """Connected groups of names linked by any parent relation."""
    acc = accounts.where(F.col("account").isNotNull())
    names = (acc.select(F.col("account").alias("node"))
             .unionByName(accounts.where(F.col("subsidiary_of").isNotNull())
                          .select(F.col("subsidiary_of").alias("node")))
             .distinct())
    edges = accounts.where(F.col("account").isNotNull() & F.col("subsidiary_of").isNotNull()) \
        .select(F.col("account").alias("src"), F.col("subsidiary_of").alias("dst"))
    comp = connected_components(edges, names)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    is_account = acc.select(F.col("account").alias("node")).distinct().withColumn("_acc", F.lit(True))
    return (comp.join(sizes, "component").join(is_account, "node", "left")
            .select(F.col("node").alias("name"), F.col("component").alias("group_id"),
                    F.col("group_size").cast("bigint").alias("group_size"),
                    F.coalesce("_acc", F.lit(False)).alias("is_account")))


def account_duplicate_candidates(accounts: DataFrame) -> DataFrame:
    """Pairs of differently written account names within two edits of each
    other, ignoring case."""
    return similar_pairs(accounts, "account", max_distance=2, fold=True)


def master_accounts(accounts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The master name of every account name. Names that look alike (see
    `account_duplicate_candidates`) are one company when rows of both agree in
    founding year and head count; links may lead over other names. The master is
    the name most current opportunities carry, the smallest in binary order if
    several do. company_names counts the company's names."""
    names = accounts.where(F.col("account").isNotNull()).select("account").distinct()
    traits = (accounts.where(F.col("account").isNotNull()).select("account", "year_established", "employees")
              .dropna().distinct())
    a, b = [traits.toDF(f"name_{side}", "year_established", "employees") for side in "ab"]
    links = (account_duplicate_candidates(accounts).join(a, "name_a").join(b, ["name_b", "year_established", "employees"])
             .select("name_a", "name_b").distinct())
    used = snapshot.where(F.col("account").isNotNull()).groupBy("account").agg(F.count(F.lit(1)).alias("_rows"))
    companies = materialize(
        connected_components(links, names, src="name_a", dst="name_b", node="account")
        .withColumnRenamed("node", "account").join(used, "account", "left").na.fill(0, ["_rows"]))
    masters = companies.groupBy("component").agg(
        F.min(F.struct(-F.col("_rows"), "account"))["account"].alias("master_account"),
        F.count(F.lit(1)).alias("company_names"))
    return companies.join(masters, "component").select("account", "master_account", "company_names")


def subsidiary_revenue_share(parents: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Closed-won revenue of each account, of its corporate group, and the first
    over the second (NULL when the group has none). Accounts in a cycle belong to
    no group and have no row."""
    won = (snapshot.where((F.col("deal_stage") == "Won") & F.col("account").isNotNull())
           .groupBy("account").agg(money_parts(F.col("close_value")).alias("_own")))
    members = materialize(parents.where(F.col("ultimate_parent").isNotNull()).select("account", "ultimate_parent")
                          .join(won, "account", "left"))
    groups = members.groupBy("ultimate_parent").agg(
        F.struct(F.sum("_own.exact").alias("exact"), F.sum("_own.large").alias("large")).alias("_all"))

    def whole(parts: str):
        return F.coalesce(F.col(f"{parts}.exact").cast("double"), F.lit(0.0)) + F.coalesce(f"{parts}.large", F.lit(0.0))
    return members.join(groups, "ultimate_parent").select(
        "account", "ultimate_parent",
        *[F.coalesce(money_value(F.col(f"{p}.exact"), F.col(f"{p}.large")), F.lit(0.0)).alias(name)
          for p, name in (("_own", "account_revenue"), ("_all", "group_revenue"))],
        F.when(whole("_all") != 0, whole("_own") / whole("_all")).alias("revenue_share"))


# ---------------------------------------------------------------- jobs

def account_ultimate_parent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ultimate_parents(cleaned(spark, source_dir, "accounts"))


def group_revenue_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    parents = ultimate_parents(cleaned(spark, source_dir, "accounts"))
    return group_revenue_rollup(parents, current(spark, source_dir))


def corporate_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return corporate_groups(cleaned(spark, source_dir, "accounts"))


def account_duplicate_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_duplicate_candidates(cleaned(spark, source_dir, "accounts"))


def master_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return master_accounts(cleaned(spark, source_dir, "accounts"), current(spark, source_dir))


def subsidiary_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    parents = ultimate_parents(cleaned(spark, source_dir, "accounts"))
    return subsidiary_revenue_share(parents, current(spark, source_dir))
