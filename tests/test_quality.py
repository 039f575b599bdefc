"""Quality rules: a failing and a passing case for each rule on built rows,
report invariants, and the sample folders against reference counts."""

from __future__ import annotations

import datetime as dt

from conftest import duckdb_over
from pyspark.sql import functions as F

from dealbook.plans import cleaning, quality_rules
from dealbook.sources.tables import RAW_SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, tzinfo=UTC)


def _tables(spark, opps, accounts=None, products=None, teams=None):
    accounts = accounts if accounts is not None else [("Acme", "x", "1990", "1", "1", "c", None)]
    products = products if products is not None else [("P", "S", "10")]
    teams = teams if teams is not None else [("a", "m", "o")]
    clean = {
        "opportunities": cleaning.clean_opportunities(spark.createDataFrame(opps, RAW_SCHEMAS["opportunities"])),
        "accounts": cleaning.clean_accounts(spark.createDataFrame(accounts, RAW_SCHEMAS["accounts"])),
        "products": cleaning.clean_products(spark.createDataFrame(products, RAW_SCHEMAS["products"])),
        "sales_teams": cleaning.clean_sales_teams(spark.createDataFrame(teams, RAW_SCHEMAS["sales_teams"])),
    }
    return {
        "opportunities": quality_rules.flag_opportunities(
            clean["opportunities"], clean["accounts"], clean["products"], clean["sales_teams"]),
        "accounts": quality_rules.flag_accounts(clean["accounts"]),
        "products": quality_rules.flag_products(clean["products"]),
        "sales_teams": quality_rules.flag_sales_teams(clean["sales_teams"]),
    }


def _opp(oid, stage="Won", agent="a", product="P", account="Acme", engage="2025-1-1",
         close="2025-1-2", value="10"):
    return (oid, agent, product, account, stage, engage, close, value, T0, T0)


def _counts(flagged):
    summary = quality_rules.quality_summary(flagged)
    return {r.rule_id: r.failed_count for r in summary.collect()}


def test_clean_row_passes_every_rule(spark):
    counts = _counts(_tables(spark, [_opp("ok1"), _opp("ok2", stage="Prospecting", engage=None,
                                                      close=None, value=None)]))
    assert counts == {f"R{i}": 0 for i in range(1, 16)}


def test_each_rule_fails_on_its_case(spark):
    opps = [
        _opp("dup"), _opp("dup"),                       # R1: both copies fail
        _opp("s1", stage="Stalled"), _opp("s2", stage=None),   # R2
        _opp("p1", product="Nope"), _opp("p2", product=None),  # R3 fails once; NULL passes
        _opp("g1", agent="nobody"),                     # R4
        _opp("c1", account="Ghost"), _opp("c2", account=None),  # R5 once; R6 once
        _opp("e1", stage="Engaging", engage=None, close=None, value=None),  # R7
        _opp("w1", close=None),                         # R8
        _opp("l1", stage="Lost", close=None, value="0"),  # R9
        _opp("v1", value="0"), _opp("v2", value="NaN"),  # R10 twice
        _opp("o1", engage="2025-1-5", close="2025-1-4"),  # R11; equal dates pass
        _opp("o2", engage="2025-1-5", close="2025-1-5"),
    ]
    accounts = [("Acme", "x", "1", "1", "1", "c", None), ("Acme", "y", "1", "1", "1", "c", None)]
    products = [("P", "S", "10"), ("Q", "S", None), ("Q", "S", "5"), ("Z", "S", "0")]
    teams = [("a", "m", "o"), ("b", "m", "o"), ("b", "n", "o")]
    counts = _counts(_tables(spark, opps, accounts, products, teams))
    assert counts == {"R1": 2, "R2": 2, "R3": 1, "R4": 1, "R5": 1, "R6": 1, "R7": 1, "R8": 1,
                      "R9": 1, "R10": 2, "R11": 1, "R12": 2, "R13": 2, "R14": 2, "R15": 2}


def test_summary_order_and_detail_rows(spark):
    opps = [_opp("n1", account=None), _opp("n2", account=None)]
    flagged = _tables(spark, opps)
    summary = quality_rules.quality_summary(flagged).orderBy("position").collect()
    assert [r.rule_id for r in summary] == ["R6", "R1", "R3", "R4", "R8", "R10", "R2", "R5", "R7",
                                            "R9", "R11", "R12", "R13", "R14", "R15"]
    assert [r.status for r in summary] == ["Fail"] + ["Pass"] * 14
    severities = {r.rule_id: r.severity for r in summary}
    assert [k for k, v in severities.items() if v == "Critical"] == ["R1", "R3", "R4", "R8", "R10"]
    assert severities["R6"] == "Medium"
    detail = quality_rules.quality_detail(flagged).collect()
    assert sorted(r.record_id for r in detail) == ["n1", "n2"]
    assert {r.rule_id for r in detail} == {"R6"}


def test_detail_without_failures_keeps_columns(spark):
    detail = quality_rules.quality_detail(_tables(spark, [_opp("fine")]))
    assert detail.count() == 0
    assert detail.columns == ["rule_id", "rule_name", "table_name", "severity", "record_id",
                              "issue_description", "recommended_action"]


def test_flags_are_never_null(spark, odd_dir):
    flagged = quality_rules.flagged_tables(spark, odd_dir)["opportunities"]
    nulls = flagged.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in quality_rules.FLAG_COLUMNS]).first()
    assert all(v == 0 for v in nulls)


REFERENCE_COUNTS_SQL_TEMPLATE = """
WITH o AS ({opps}), a AS ({acc}), p AS ({prod}), t AS ({team}),
n AS (SELECT opportunity_id, COUNT(*) AS c FROM o GROUP BY opportunity_id)
SELECT
  (SELECT COALESCE(SUM(c), 0) FROM n WHERE c > 1) AS r1,
  (SELECT COUNT(*) FROM o WHERE deal_stage IS NULL OR deal_stage NOT IN ('Prospecting','Engaging','Won','Lost')) AS r2,
  (SELECT COUNT(*) FROM o WHERE product IS NOT NULL AND product NOT IN (SELECT product FROM p WHERE product IS NOT NULL)) AS r3,
  (SELECT COUNT(*) FROM o WHERE sales_agent IS NOT NULL AND sales_agent NOT IN (SELECT sales_agent FROM t WHERE sales_agent IS NOT NULL)) AS r4,
  (SELECT COUNT(*) FROM o WHERE account IS NOT NULL AND account NOT IN (SELECT account FROM a WHERE account IS NOT NULL)) AS r5,
  (SELECT COUNT(*) FROM o WHERE account IS NULL) AS r6,
  (SELECT COUNT(*) FROM o WHERE deal_stage IN ('Engaging','Won','Lost') AND engage_date IS NULL) AS r7,
  (SELECT COUNT(*) FROM o WHERE deal_stage = 'Won' AND close_date IS NULL) AS r8,
  (SELECT COUNT(*) FROM o WHERE deal_stage = 'Lost' AND close_date IS NULL) AS r9,
  (SELECT COUNT(*) FROM o WHERE deal_stage = 'Won' AND (close_value IS NULL OR close_value <= 0)) AS r10,
  (SELECT COUNT(*) FROM o WHERE close_date < engage_date) AS r11,
  (SELECT COUNT(*) FROM a WHERE account IN (SELECT account FROM a GROUP BY account HAVING COUNT(*) > 1)) AS r12,
  (SELECT COUNT(*) FROM p WHERE product IN (SELECT product FROM p GROUP BY product HAVING COUNT(*) > 1)) AS r13,
  (SELECT COUNT(*) FROM t WHERE sales_agent IN (SELECT sales_agent FROM t GROUP BY sales_agent HAVING COUNT(*) > 1)) AS r14,
  (SELECT COUNT(*) FROM p WHERE sales_price IS NULL OR sales_price <= 0) AS r15
"""


def test_rule_counts_against_plain_sql(spark, sf001, odd_dir):
    sql = REFERENCE_COUNTS_SQL_TEMPLATE.format(
        opps=cleaning.CLEAN_OPPORTUNITIES_SQL, acc=cleaning.CLEAN_ACCOUNTS_SQL,
        prod=cleaning.CLEAN_PRODUCTS_SQL, team=cleaning.CLEAN_SALES_TEAMS_SQL)
    for folder in (sf001, odd_dir):
        expected = duckdb_over(folder).execute(sql).fetchone()
        got = _counts(quality_rules.flagged_tables(spark, folder))
        assert [got[f"R{i}"] for i in range(1, 16)] == [int(v) for v in expected]
        detail = quality_rules.quality_detail(quality_rules.flagged_tables(spark, folder))
        per_rule = {r.rule_id: r["count"] for r in detail.groupBy("rule_id").count().collect()}
        assert {k: v for k, v in got.items() if v} == per_rule
