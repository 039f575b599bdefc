"""What the incremental merge and the quality summary read, and how stored
buckets and large streamed amounts are kept."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from test_plans import physical_plan

from dealbook.plans import incremental, quality_rules, reports
from dealbook.sources.store import BucketedTable, workspace_dir
from dealbook.sources.tables import read_raw
from dealbook.streaming import jobs


def test_merge_reads_only_new_rows(spark, sf001, monkeypatch):
    plans = []
    monkeypatch.setattr(incremental, "merge_into", lambda store, rows, *_: plans.append(physical_plan(rows)))
    store = incremental.snapshot_store(spark, f"{workspace_dir(spark)}/{uuid.uuid4().hex}")
    incremental.upsert_run(spark, read_raw(spark, sf001, "opportunities"), store, 1_700_000_000_000_000)
    assert any("PushedFilters" in line and "LessThanOrEqual(ingested_at" in line for line in plans[0].splitlines())


def test_summary_scans_the_opportunities_once(spark, sf001):
    flagged = quality_rules.flagged_tables(spark, sf001, count_repeats=False)
    plan = physical_plan(quality_rules.quality_summary(flagged))
    assert sum(line.startswith("Location") and "opportunities.parquet" in line for line in plan.splitlines()) == 1


def test_summary_equals_flagged_rows(spark, odd_dir):
    def counts(count_repeats):
        flagged = quality_rules.flagged_tables(spark, odd_dir, count_repeats)
        return {r.rule_id: r.failed_count for r in quality_rules.quality_summary(flagged).collect()}
    assert counts(False) == counts(True)


def test_rollup_reads_only_used_columns(spark, sf001):
    plan = physical_plan(reports.kpi_rollup_by_team_job(spark, sf001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "opportunity_id" in line]
    assert read and all("engage_date" not in line and "close_date" not in line for line in read)


def test_merges_keep_untouched_buckets(spark):
    rows = spark.range(40).select(F.col("id"), F.lit(0).alias("v"))
    table = BucketedTable(spark, f"{workspace_dir(spark)}/{uuid.uuid4().hex}", rows.schema, "id", 4)
    table.commit_buckets(rows, table.touched_buckets(rows), 1, None)
    bucket = table.touched_buckets(rows.where("id = 7"))
    changed = table.read_buckets(bucket).withColumn("v", F.lit(1))
    n = changed.count()
    table.commit_buckets(changed, bucket, 2, None)
    assert 0 < n < 40
    assert table.current().agg(F.count("*"), F.sum("v")).first() == (40, n)


def test_streamed_totals_keep_large_amounts(spark):
    rows = spark.createDataFrame(
        [(1, 0, 0, 0, 1e29, None, 3), (1, 0, 0, 0, 5.01, None, None)],
        "is_won int, is_lost int, is_open int, is_missing_account int, close_value double, "
        "estimated_opportunity_value double, days_to_close int")
    total = jobs._add({}, jobs._signed_components(rows, 1).first())
    assert jobs.summary_from_components(spark, total).first().closed_won_revenue == 1e29
    total = jobs._add(total, jobs._signed_components(rows.where("close_value > 6"), -1).first())
    assert jobs.summary_from_components(spark, total).first().closed_won_revenue == 5.01
