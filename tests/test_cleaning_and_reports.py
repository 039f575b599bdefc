"""Cleaning, current snapshot, enrichment and KPI reports.

Built rows cover the edge cases; the sample folders are compared with
independent DuckDB statements of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import as_multiset, duckdb_over
from pyspark.sql import functions as F

from dealbook.plans import cleaning, reports, snapshot
from dealbook.sources.tables import RAW_SCHEMAS

UTC = dt.timezone.utc


def raw_opps(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["opportunities"])


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


def test_clean_opportunities_rules(spark):
    rows = [
        ("  A1 ", "\tAgent A ", "GTXPro", "N/A", " wON ", "2025-1-2", "2025-01-05", " 1e3 ", ts(5), ts(5, 1)),
        ("A2", "Agent A", "GTX Pro", "Acme", "closed-won", "2025-02-30", "2025", "1,250", ts(6), ts(6, 1)),
        ("A3", "Agent  B", "gtxpro", "", None, "05/01/2025", "TBD", "12d", ts(7), ts(7, 1)),
    ]
    got = cleaning.clean_opportunities(raw_opps(spark, rows)).collect()
    assert [r.opportunity_id for r in got] == ["A1", "A2", "A3"]
    assert [r.sales_agent for r in got] == ["Agent A", "Agent A", "Agent  B"]
    assert [r.product for r in got] == ["GTX Pro", "GTX Pro", "gtxpro"]
    assert [r.account for r in got] == [None, "Acme", None]
    assert [r.deal_stage for r in got] == ["Won", "Closed-Won", None]
    assert [r.engage_date for r in got] == [dt.date(2025, 1, 2), None, None]
    assert [r.close_date for r in got] == [dt.date(2025, 1, 5), None, None]
    assert [r.close_value for r in got] == [1000.0, None, None]


def test_cleaning_twice_equals_once_and_keeps_rows(spark, sf001):
    for name, cleaner in cleaning.CLEANERS.items():
        once = cleaning.cleaned(spark, sf001, name)
        twice = cleaner(once)
        assert as_multiset(once.collect()) == as_multiset(twice.collect()), name
        raw_count = spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert once.count() == raw_count


def test_clean_accounts_fixes_and_numbers(spark):
    rows = [("Acme", "technolgy", "1996.0", "1,234.50", "2822.0", "Philipines", None),
            ("acme", "Technolgy", "1996.5", "N/A", "12", " Philipines", "Acme"),
            ("Beta", "retail", "unknown", "10.5", None, "Chile", " ")]
    got = cleaning.clean_accounts(spark.createDataFrame(rows, RAW_SCHEMAS["accounts"])).collect()
    assert [r.sector for r in got] == ["technology", "Technolgy", "retail"]
    assert [r.office_location for r in got] == ["Philippines", "Philippines", "Chile"]
    assert [r.year_established for r in got] == [1996, None, None]
    assert [r.revenue for r in got] == [None, None, 10.5]
    assert [r.employees for r in got] == [2822, 12, None]
    assert [r.subsidiary_of for r in got] == [None, "Acme", None]


def test_current_snapshot_newest_extract_wins(spark):
    rows = [
        ("X", "a", "p", None, "Prospecting", None, None, None, ts(1), ts(1, 1)),
        ("X", "a", "p", None, "Won", "2025-1-1", "2025-1-3", "10", ts(3), ts(3, 1)),
        # An older export that lands late must not replace the newer one.
        ("X", "a", "p", None, "Engaging", "2025-1-1", None, None, ts(2), ts(20)),
        ("Y", "b", "p", None, "Lost", None, None, "0", ts(4), ts(4, 1)),
        ("Y", "b", "p", None, "Lost", None, None, "0", ts(4), ts(4, 1)),
    ]
    snap = snapshot.current_snapshot(cleaning.clean_opportunities(raw_opps(spark, rows)))
    got = {r.opportunity_id: r.deal_stage for r in snap.collect()}
    assert got == {"X": "Won", "Y": "Lost"}


def _enriched_from(spark, opp_rows, accounts, products, teams):
    opps = cleaning.clean_opportunities(raw_opps(spark, opp_rows))
    acc = cleaning.clean_accounts(spark.createDataFrame(accounts, RAW_SCHEMAS["accounts"]))
    prod = cleaning.clean_products(spark.createDataFrame(products, RAW_SCHEMAS["products"]))
    team = cleaning.clean_sales_teams(spark.createDataFrame(teams, RAW_SCHEMAS["sales_teams"]))
    return reports.enrich(snapshot.current_snapshot(opps), acc, prod, team)


def test_fanout_kept_and_failing_rows_stay(spark):
    opps = [("D1", "a", "P", None, "Won", "2025-1-1", "2025-1-1", "100", ts(1), ts(1)),
            ("D2", "zz", "Q", "Ghost", "Won", None, None, None, ts(1), ts(1))]
    enr = _enriched_from(spark, opps, [("Acme", "x", "1", "1", "1", "c", None)],
                         [("P", "S1", "10"), ("P", "S2", "20")], [("a", "m", "o")])
    assert enr.count() == 3
    ex = reports.executive_summary(enr).first()
    assert ex.total_opportunities == 3 and ex.won_opportunities == 3
    assert ex.closed_won_revenue == 200.0
    assert ex.avg_days_to_close == 0.0
    assert ex.opportunities_missing_account == 2
    perf = {(r.sales_agent, r.manager): r.total_opportunities
            for r in reports.sales_performance(enr).collect()}
    assert perf == {("a", "m"): 2, ("zz", None): 1}


def test_empty_book(spark):
    enr = _enriched_from(spark, [], [], [], [])
    ex = reports.executive_summary(enr).collect()
    assert len(ex) == 1
    assert ex[0].total_opportunities == 0
    assert all(ex[0][c] is None for c in reports.EXECUTIVE[1:])
    assert reports.sales_performance(enr).count() == 0


def test_win_rate_rounding_and_no_closed(spark):
    opps = ([(f"W{i}", "a", "P", None, "Won", None, None, "1", ts(1), ts(1)) for i in range(107)]
            + [(f"L{i}", "a", "P", None, "Lost", None, None, "0", ts(1), ts(1)) for i in range(53)]
            + [("O1", "b", "P", None, "Prospecting", None, None, None, ts(1), ts(1))])
    enr = _enriched_from(spark, opps, [], [("P", "S", "5")], [("a", "m", "o"), ("b", "m", "o")])
    rates = {r.sales_agent: r.win_rate for r in reports.sales_performance(enr).collect()}
    assert rates == {"a": 0.6688, "b": None}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_against_reference_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    con = duckdb_over(folder)
    checks = {
        cleaning.CLEAN_OPPORTUNITIES_SQL: lambda: cleaning.cleaned(spark, folder, "opportunities"),
        cleaning.CLEAN_ACCOUNTS_SQL: lambda: cleaning.cleaned(spark, folder, "accounts"),
        cleaning.CLEAN_PRODUCTS_SQL: lambda: cleaning.cleaned(spark, folder, "products"),
        cleaning.CLEAN_SALES_TEAMS_SQL: lambda: cleaning.cleaned(spark, folder, "sales_teams"),
        snapshot.CURRENT_OPPORTUNITIES_SQL: lambda: snapshot.current(spark, folder),
        reports.ENRICHED_OPPORTUNITIES_SQL: lambda: reports.enriched(spark, folder),
        reports.EXECUTIVE_SUMMARY_SQL: lambda: reports.executive_summary_job(spark, folder),
        reports.SALES_PERFORMANCE_SQL: lambda: reports.sales_performance_job(spark, folder),
        reports.PRODUCT_PERFORMANCE_SQL: lambda: reports.product_performance_job(spark, folder),
        reports.MANAGER_PERFORMANCE_SQL: lambda: reports.manager_performance_job(spark, folder),
        reports.ACCOUNT_PERFORMANCE_SQL: lambda: reports.account_performance_job(spark, folder),
    }
    for sql, query in checks.items():
        assert as_multiset(con.execute(sql).fetchall()) == as_multiset(query().collect())


def test_reports_reconcile(spark, sf001):
    enr = reports.enriched(spark, sf001)
    ex = reports.executive_summary(enr).first()
    for report in (reports.sales_performance(enr), reports.product_performance(enr),
                   reports.manager_performance(enr), reports.regional_performance(enr)):
        sums = report.agg(*[F.sum(c).alias(c) for c in
                            ("total_opportunities", "won_opportunities", "lost_opportunities")]).first()
        assert sums.total_opportunities == ex.total_opportunities
        assert sums.won_opportunities == ex.won_opportunities
        assert sums.lost_opportunities == ex.lost_opportunities
    levels = {r.level: r.total_opportunities
              for r in reports.kpi_rollup_by_team(enr).groupBy("level")
              .agg(F.sum("total_opportunities").alias("total_opportunities")).collect()}
    assert set(levels.values()) == {ex.total_opportunities}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    enr = reports.enriched(spark, sf001)
    a = reports.sales_performance(enr.repartition(1)).collect()
    b = reports.sales_performance(enr.repartition(13)).collect()
    assert as_multiset(a) == as_multiset(b)
