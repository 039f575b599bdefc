"""Reports as they once stood, repaired keys, merged company names and KPIs
without failing opportunities."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import uuid
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from conftest import as_multiset, duckdb_over

from dealbook.operators.median import group_medians
from dealbook.plans import hierarchy, keys, quality_rules, reports, snapshot, trends
from dealbook.plans.cleaning import cleaned
from dealbook.sources.store import workspace_dir

UTC = dt.timezone.utc
OPPORTUNITIES = ("opportunity_id string, sales_agent string, product string, account string, deal_stage string, "
                 "engage_date date, close_date date, close_value double, extracted_at timestamp, ingested_at timestamp")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reports_equal_reference_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    con = duckdb_over(folder)
    for sql, job in ((trends.REVENUE_AS_REPORTED_SQL, trends.revenue_as_reported_job),
                     (trends.STAGE_VELOCITY_SQL, trends.stage_velocity_job),
                     (keys.CONFORMED_OPPORTUNITIES_SQL, keys.conformed_opportunities_job)):
        assert as_multiset(job(spark, folder).collect()) == as_multiset(con.execute(sql).fetchall()), job.__name__


def version(id_, stage, value, extracted, ingested, close="2025-01-15"):
    return (id_, "a", "p", None, stage, None, close and dt.date.fromisoformat(close), value,
            dt.datetime.fromisoformat(extracted).replace(tzinfo=UTC), dt.datetime.fromisoformat(ingested).replace(tzinfo=UTC))


def test_reports_restate_past_months(spark):
    rows = [version("a", "Won", 10.0, "2025-01-20", "2025-01-20"),
            version("a", "Won", 12.0, "2025-02-20", "2025-03-02"),  # a late correction
            version("a", "Won", 99.0, "2025-02-01", "2025-04-30"),  # older still, so never read
            version("b", "Won", None, "2025-02-03", "2025-02-01"),  # midnight of the first counts next month
            version("b", "Lost", 5.0, "2025-03-03", "2025-03-03"),
            version("c", "Won", 1e29, "2025-03-03", "2025-03-03"), version("d", "Won", 5.0, "2025-03-03", "2025-03-03"),
            version("e", "Engaging", None, "2025-05-03", "2025-05-03", None)]
    df = spark.createDataFrame(rows + rows[:2], OPPORTUNITIES)
    got = {(str(r.report_date)[:7], r.won_opportunities, r.closed_won_revenue) for r in trends.revenue_as_reported(df).collect()}
    assert got == {("2025-02", 1, 10.0), ("2025-03", 2, 10.0), ("2025-04", 3, 1e29), ("2025-05", 3, 1e29), ("2025-06", 3, 1e29)}
    last = {(r.close_month, r.won_opportunities, r.closed_won_revenue)
            for r in trends.monthly_closed_won_revenue(snapshot.current_snapshot(df)).collect()}
    assert last == {(dt.date(2025, 1, 1), 3, 1e29)}
    assert trends.revenue_as_reported(df.limit(0)).collect() == []


def test_stage_velocity_adds_up_separate_stays(spark):
    rows = [version("a", "Prospecting", None, "2025-01-01", "2025-01-01"), version("a", "Engaging", None, "2025-01-03", "2025-01-03"),
            version("a", "Prospecting", None, "2025-01-04", "2025-01-04"), version("a", None, None, "2025-01-05", "2025-01-05"),
            version("b", "Prospecting", None, "2025-01-01", "2025-01-01"), version("b", "Won", None, "2025-01-01T12:00", "2025-01-09"),
            version("c", "Engaging", None, "2025-01-01", "2025-01-01")]
    got = trends.stage_velocity(snapshot.stage_history(spark.createDataFrame(rows * 2, OPPORTUNITIES))).collect()
    assert {tuple(r) for r in got} == {("Prospecting", 2, 1.75), ("Engaging", 1, 1.0)}
    none = trends.stage_velocity(snapshot.stage_history(spark.createDataFrame([], OPPORTUNITIES))).collect()
    assert {tuple(r) for r in none} == {("Prospecting", 0, None), ("Engaging", 0, None)}


def test_group_medians(spark):
    rng = random.Random(6)
    rows = [(g, rng.choice([None, rng.randint(-50, 50), rng.randint(-10 ** 9, 10 ** 9)])) for g in [None, *"abbcccc"] * 60]
    rows += [("one", 7), ("none", None)]
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    for width in (1, 30, 10 ** 10):
        got = {r.g: (r["count"], r.median) for r in group_medians(
            spark.createDataFrame(rows, "g string, v bigint"), "g", "v", width).collect()}
        assert got == {g: (len(v), statistics.median(v)) for g, v in groups.items()}


def test_repairing_keys_twice_changes_nothing(spark, odd_dir):
    dims = {t: cleaned(spark, odd_dir, t) for t in ("accounts", "products", "sales_teams")}
    once = keys.conform_keys(snapshot.current(spark, odd_dir), dims)
    assert once.where("repaired_keys > 0").count() > 0
    again = keys.conform_keys(once.drop("repaired_keys"), dims)
    assert again.where("repaired_keys > 0").count() == 0
    assert as_multiset(again.drop("repaired_keys").collect()) == as_multiset(once.drop("repaired_keys").collect())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_master_accounts_against_all_pairs(spark, odd_dir):
    accounts, deals = cleaned(spark, odd_dir, "accounts"), snapshot.current(spark, odd_dir)
    made_up = [("Acme Corp", 1990, 5), ("Acme Crop", 1990, 5), ("ACME CROPS", 1991, 5), ("ACME CROPS", 1990, 5),
               ("Acme Cor", 1990, None), ("Zed", None, None), (None, 1990, 5)]
    extra = spark.createDataFrame(made_up, "account string, year_established bigint, employees bigint")
    accounts = accounts.unionByName(extra, allowMissingColumns=True)
    traits, used = defaultdict(set), Counter(r.account for r in deals.collect())
    for r in accounts.collect():
        if r.account is not None:
            traits[r.account] |= {(r.year_established, r.employees)} - {(None, r.employees), (r.year_established, None)}
    group = {n: {n} for n in traits}
    for a, b in combinations(sorted(traits), 2):
        if abs(len(a) - len(b)) <= 2 and traits[a] & traits[b] and edits(a.lower(), b.lower()) <= 2 and group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    expected = {(n, min(g, key=lambda m: (-used[m], m.encode())), len(g)) for n, g in group.items()}
    got = hierarchy.master_accounts(accounts, deals).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert ("Acme Crop", "ACME CROPS", 3) in expected


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_kpis_without_failing_opportunities(spark, which, request):
    folder = request.getfixturevalue(which)
    tables = [cleaned(spark, folder, t) for t in ("accounts", "products", "sales_teams")]
    current = snapshot.current(spark, folder).cache()
    got = {r.excluded: tuple(r)[1:] for r in quality_rules.kpi_quality_impact(current, *tables).collect()}
    flags = quality_rules.flag_opportunities(current, *tables).cache()
    failing = {"none": "false", "Critical": "r3 or r4 or r8 or r10"}
    failing["High"] = failing["Critical"] + " or r2 or r5 or r7 or r9 or r11"
    failing["Medium"] = failing["High"] + " or r6"
    assert list(sorted(got)) == sorted(failing)
    for level, rule in failing.items():
        rest = flags.where(f"not ({rule})").select(current.columns)
        summary = reports.executive_summary(reports.enrich(rest, *tables)).drop("opportunities_missing_account").first()
        assert got[level] == (flags.where(rule).count(), *summary)
    none = quality_rules.kpi_quality_impact(current.limit(0), *tables).collect()
    assert {r.excluded: tuple(r)[1:] for r in none} == dict.fromkeys(failing, (0, 0, *[None] * 7))


def test_missing_ids_are_counted_and_stored(spark):
    path = f"{workspace_dir(spark)}/{uuid.uuid4().hex}"
    rows = [version(None, "Won", 1.0, "2025-01-01", "2025-01-01")] * 2 + [version("a", None, None, "2025-01-01", "2025-01-01")]
    df = spark.createDataFrame(rows, OPPORTUNITIES)
    assert tuple(quality_rules.missing_opportunity_ids(df, path).first()) == (3, 2, "Fail")
    assert spark.read.parquet(path).collect() == df.where("opportunity_id is null").collect()
    assert tuple(quality_rules.missing_opportunity_ids(df.limit(0), path).first()) == (0, 0, "Pass")
    assert spark.read.parquet(path).schema == df.schema and spark.read.parquet(path).count() == 0


def test_coverage_and_revenue_shares(spark, sf001):
    deals = reports.enriched(spark, sf001).cache()
    until = dt.date(2026, 1, 31)
    open_, won = Counter(), Counter()
    for r in deals.collect():
        open_[r.sales_agent] += (r.estimated_opportunity_value or 0) * r.is_open
        won[r.sales_agent] += (r.close_value or 0) if r.is_won and r.close_date and 0 <= (until - r.close_date).days < 90 else 0
    got = {r.sales_agent: r for r in trends.agent_pipeline_coverage(deals, "2026-01-31", 90).collect()}
    assert set(got) == set(open_)
    for agent, r in got.items():
        assert r.open_pipeline_value == pytest.approx(open_[agent]) and r.trailing_won_revenue == pytest.approx(won[agent])
        assert r.coverage_ratio == (pytest.approx(open_[agent] / won[agent]) if won[agent] > 0 else None)

    current = snapshot.current(spark, sf001)
    parents = hierarchy.ultimate_parents(cleaned(spark, sf001, "accounts"))
    shares = hierarchy.subsidiary_revenue_share(parents, current).collect()
    groups = {r.ultimate_parent: r.closed_won_revenue for r in hierarchy.group_revenue_rollup(parents, current).collect()}
    total = Counter()
    for r in shares:
        assert r.group_revenue == groups[r.ultimate_parent]
        assert r.revenue_share is None if r.group_revenue == 0 else r.revenue_share == pytest.approx(r.account_revenue / r.group_revenue)
        total[r.ultimate_parent] += r.account_revenue
    assert set(total) == set(groups) and all(total[g] == pytest.approx(v) for g, v in groups.items())


def test_very_large_amounts_are_in_every_total(spark):
    rows = [(*version(i, "Won", v, "2025-01-01", "2025-01-01")[:3], "A", *version(i, "Won", v, "2025-01-01", "2025-01-01")[4:])
            for i, v in (("a", 1e29), ("b", 5.0), ("c", None))]
    deals = spark.createDataFrame(rows, OPPORTUNITIES)
    none = spark.createDataFrame([], "account string, sector string, revenue double, employees bigint, office_location string, "
                                     "sales_agent string, manager string, regional_office string, product string, "
                                     "series string, sales_price double")
    full = reports.enrich(deals, none, none, none)
    assert tuple(reports.stage_analysis(full).first())[3:] == (1e29, 5e28)
    assert tuple(reports.deal_size_summary(full).first()) == (1e29, 2, 5e28)
    assert trends.running_revenue_by_agent(deals).first().cumulative_revenue == 1e29
    assert trends.rolling_won_revenue_30d(deals).first().revenue_30d == 1e29
    parents = spark.createDataFrame([("A", "A")], "account string, ultimate_parent string")
    assert hierarchy.group_revenue_rollup(parents, deals).first().closed_won_revenue == 1e29
