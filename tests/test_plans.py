"""Physical plan checks: batch jobs stay inside the JVM (no Python evaluation
nodes), never pair rows with a Cartesian product or a nested-loop join, and
read only the columns they use."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from dealbook.operators.quality import repeated_key
from dealbook.plans import estimates, hierarchy, keys, profiling, quality_rules, reports, snapshot, trends

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

BATCH_JOBS = [
    snapshot.stage_transitions_job,
    reports.enriched_opportunities_job, reports.executive_summary_job, reports.sales_performance_job,
    reports.product_performance_job, reports.kpi_rollup_by_team_job, reports.stage_analysis_job,
    reports.deal_size_summary_job, reports.sector_performance_job, reports.top_accounts_by_revenue_job,
    reports.report_reconciliation_job,
    quality_rules.opportunity_rule_flags_job, quality_rules.quality_trust_indicators_job,
    quality_rules.daily_quality_trend_job,
    profiling.profile_raw_tables_job, profiling.inferred_column_types_job, profiling.null_token_usage_job,
    profiling.cleaning_change_counts_job, profiling.late_row_report_job,
    keys.orphan_keys_job, keys.orphan_key_candidates_job, keys.join_fanout_report_job,
    keys.agents_without_deals_job,
    trends.monthly_closed_won_revenue_job, trends.quarterly_win_rate_by_office_job,
    trends.agent_rank_in_office_job, trends.running_revenue_by_agent_job,
    trends.rolling_won_revenue_30d_job, trends.median_days_to_close_by_product_job,
    trends.month_end_open_book_job,
    hierarchy.account_duplicate_candidates_job,
    estimates.approx_distinct_accounts_per_agent_job, estimates.approx_days_to_close_quantiles_job,
]


def physical_plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python_nodes(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    assert not [node for node in FORBIDDEN if node in plan]


def test_scan_reads_only_used_columns(spark, sf001):
    plan = physical_plan(keys.team_structure_summary_job(spark, sf001))
    assert "ReadSchema: struct<sales_agent:string,manager:string,regional_office:string>" in plan
    plan = physical_plan(trends.monthly_closed_won_revenue_job(spark, sf001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "opportunity_id" in line]
    assert read and all("account" not in line and "engage_date" not in line for line in read)


def test_enrichment_shuffles_the_fact_once(spark, sf001):
    plan = physical_plan(reports.enriched_opportunities_job(spark, sf001))
    fact_scans = [line for line in plan.splitlines()
                  if line.startswith("Location") and "opportunities.parquet" in line]
    assert len(fact_scans) == 1


def test_opportunities_meet_large_dimensions_while_narrow(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = physical_plan(reports.enriched_opportunities_job(spark, sf001))
    finally:
        spark.conf.set(threshold, before)
    shuffled = [part for part in plan.split("\n\n") if "hashpartitioning(account#" in part and "opportunity_id#" in part]
    assert len(shuffled) == 1
    assert "manager#" not in shuffled[0] and "series#" not in shuffled[0]


def test_only_repeated_keys_are_joined_back(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,), ("c",)], "id string")
    flagged = repeated_key(rows, ["id"], "repeated")
    assert sorted(map(tuple, flagged.collect()), key=str) == [
        ("a", True), ("a", True), ("b", False), ("c", False), (None, True), (None, True)]
    assert re.search(r"Condition : \(_n#\d+L > 1\)", physical_plan(flagged))


def test_name_variants_are_dealt_out_and_never_broadcast(spark, sf001):
    plan = physical_plan(hierarchy.account_duplicate_candidates_job(spark, sf001))
    on_variants = [line for line in plan.splitlines() if line.startswith("Left keys") and "vh#" in line]
    assert on_variants and "SortMergeJoin" in plan
    assert "REPARTITION_BY_NUM" in plan
    joins = plan.split("\n\n")
    assert not any("BroadcastHashJoin" in part and "vh#" in part for part in joins)


def operators(df) -> list[str]:
    """Operators of the plan, the last to run first."""
    return re.findall(r"([A-Za-z]+)(?: [A-Za-z]+)* \(\d+\)$", physical_plan(df).split("\n\n")[0], re.M)


def test_orphan_keys_are_counted_before_the_dimension_join(spark, sf001):
    found = operators(keys.orphan_keys_job(spark, sf001))
    join = next(i for i, name in enumerate(found) if name.endswith("Join"))
    assert "HashAggregate" in found[join:] and "HashAggregate" not in found[:join]


def test_account_sketches_are_made_where_the_agent_is(spark, sf001):
    found = operators(estimates.approx_distinct_accounts_per_agent_job(spark, sf001))
    made = found.index("HashAggregate")
    assert found[made:made + 3] == ["HashAggregate", "HashAggregate", "Exchange"]
