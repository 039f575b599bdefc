"""Every query that has a reference SQL statement returns exactly the rows of
that statement, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest
from conftest import as_multiset, duckdb_over

from dealbook.plans import cleaning, keys, outcomes, profiling, quality_rules, reports, snapshot, trends

PAIRS = {
    "clean_opportunities": (cleaning.CLEAN_OPPORTUNITIES_SQL, lambda s, d: cleaning.cleaned(s, d, "opportunities")),
    "clean_accounts": (cleaning.CLEAN_ACCOUNTS_SQL, lambda s, d: cleaning.cleaned(s, d, "accounts")),
    "current_opportunities": (snapshot.CURRENT_OPPORTUNITIES_SQL, snapshot.current),
    "regional_performance": (reports.REGIONAL_PERFORMANCE_SQL, reports.regional_performance_job),
    "sector_performance": (reports.SECTOR_PERFORMANCE_SQL, reports.sector_performance_job),
    "sector_series_revenue": (reports.SECTOR_SERIES_REVENUE_SQL, reports.sector_series_revenue_job),
    "top_accounts_by_revenue": (reports.TOP_ACCOUNTS_BY_REVENUE_SQL, reports.top_accounts_by_revenue_job),
    "deal_stage_values": (profiling.DEAL_STAGE_VALUES_SQL, profiling.deal_stage_values_job),
    "missing_close_by_stage": (profiling.MISSING_CLOSE_BY_STAGE_SQL, profiling.missing_close_by_stage_job),
    "late_row_report": (profiling.LATE_ROW_REPORT_SQL, profiling.late_row_report_job),
    "orphan_keys": (keys.ORPHAN_KEYS_SQL, keys.orphan_keys_job),
    "team_structure_summary": (keys.TEAM_STRUCTURE_SUMMARY_SQL, keys.team_structure_summary_job),
    "monthly_closed_won_revenue": (trends.MONTHLY_CLOSED_WON_REVENUE_SQL, trends.monthly_closed_won_revenue_job),
    "days_to_close_distribution": (trends.DAYS_TO_CLOSE_DISTRIBUTION_SQL, trends.days_to_close_distribution_job),
    "median_days_to_close_by_product": (trends.MEDIAN_DAYS_TO_CLOSE_BY_PRODUCT_SQL,
                                        trends.median_days_to_close_by_product_job),
    "stalled_open_deals": (trends.STALLED_OPEN_DEALS_SQL, trends.stalled_open_deals_job),
    "account_first_win": (trends.ACCOUNT_FIRST_WIN_SQL, trends.account_first_win_job),
    "engage_cohort_conversion": (trends.ENGAGE_COHORT_CONVERSION_SQL, trends.engage_cohort_conversion_job),
    "data_quality_summary": (quality_rules.DATA_QUALITY_SUMMARY_SQL, quality_rules.data_quality_summary_job),
    "data_quality_monitor": (quality_rules.DATA_QUALITY_MONITOR_SQL, quality_rules.data_quality_monitor_job),
    "daily_quality_trend": (quality_rules.DAILY_QUALITY_TREND_SQL, quality_rules.daily_quality_trend_job),
    "stage_analysis": (reports.STAGE_ANALYSIS_SQL, reports.stage_analysis_job),
    "deal_size_summary": (reports.DEAL_SIZE_SUMMARY_SQL, reports.deal_size_summary_job),
    "report_reconciliation": (reports.REPORT_RECONCILIATION_SQL, reports.report_reconciliation_job),
    "running_revenue_by_agent": (trends.RUNNING_REVENUE_BY_AGENT_SQL, trends.running_revenue_by_agent_job),
    "rolling_won_revenue_30d": (trends.ROLLING_WON_REVENUE_30D_SQL, trends.rolling_won_revenue_30d_job),
    "agent_rank_in_office": (trends.AGENT_RANK_IN_OFFICE_SQL, trends.agent_rank_in_office_job),
    "quarterly_win_rate_by_office": (trends.QUARTERLY_WIN_RATE_BY_OFFICE_SQL, trends.quarterly_win_rate_by_office_job),
    "opportunity_stage_history": (snapshot.OPPORTUNITY_STAGE_HISTORY_SQL, snapshot.opportunity_stage_history_job),
    "stage_transitions": (snapshot.STAGE_TRANSITIONS_SQL, snapshot.stage_transitions_job),
    "orphan_key_candidates": (keys.ORPHAN_KEY_CANDIDATES_SQL, keys.orphan_key_candidates_job),
    "join_fanout_report": (keys.JOIN_FANOUT_REPORT_SQL, keys.join_fanout_report_job),
    "agents_without_deals": (keys.AGENTS_WITHOUT_DEALS_SQL, keys.agents_without_deals_job),
    "preview_rows": (profiling.PREVIEW_ROWS_SQL, profiling.preview_rows_job),
    "null_token_usage": (profiling.NULL_TOKEN_USAGE_SQL, profiling.null_token_usage_job),
    "deal_history_features": (outcomes.DEAL_HISTORY_FEATURES_SQL, outcomes.deal_history_features_job),
    "deal_outcome_curve": (outcomes.DEAL_OUTCOME_CURVE_SQL, outcomes.deal_outcome_curve_job),
    "quality_trust_indicators": (quality_rules.QUALITY_TRUST_INDICATORS_SQL,
                                 quality_rules.quality_trust_indicators_job),
}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_queries_equal_reference_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    con = duckdb_over(folder)
    mismatched = []
    for name, (sql, job) in PAIRS.items():
        if as_multiset(con.execute(sql).fetchall()) != as_multiset(job(spark, folder).collect()):
            mismatched.append(name)
    assert mismatched == []
