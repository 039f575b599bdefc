"""Incremental and streaming jobs: whatever the split of rows into runs or
micro-batches, and across a stop and restart, the results equal the batch
jobs over the whole table."""

from __future__ import annotations

import json

import pytest
from conftest import as_multiset
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealbook.plans import cleaning, incremental, quality_rules, reports, snapshot
from dealbook.sources.store import BucketedTable
from dealbook.sources.tables import read_raw
from dealbook.streaming import jobs


def _land_drops(spark, source_dir, target, parts, drops):
    """Append the given drops (1-based, of `parts` by arrival order) of the raw
    export rows to the table folder under `target`, as files landing later."""
    raw = read_raw(spark, source_dir, "opportunities")
    order = Window.orderBy("ingested_at", "opportunity_id", "extracted_at")
    ranked = raw.withColumn("_part", F.ntile(parts).over(order))
    for i in drops:
        (ranked.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(f"{target}/opportunities.parquet"))


def _copy_dimensions(spark, source_dir, target):
    for name in ("accounts", "products", "sales_teams"):
        read_raw(spark, source_dir, name).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


@pytest.fixture(scope="module")
def dropped(spark, sf001, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("drops"))
    _land_drops(spark, sf001, target, 4, [1, 2, 3, 4])
    _copy_dimensions(spark, sf001, target)
    return target


def test_upsert_equals_current_whatever_the_runs(spark, sf001, tmp_path):
    raw = read_raw(spark, sf001, "opportunities")
    expected = as_multiset(snapshot.current(spark, sf001).collect())
    for months in (1, 6):
        root = str(tmp_path / f"store{months}")
        got = incremental.upsert_opportunity_extracts(spark, raw, root, period_months=months)
        assert as_multiset(got.collect()) == expected
        # A rerun over the same rows applies nothing twice.
        again = incremental.upsert_opportunity_extracts(spark, raw, root, period_months=months)
        assert as_multiset(again.collect()) == expected


def test_upsert_stopped_before_commit_leaves_no_trace(spark, sf001, tmp_path):
    raw = read_raw(spark, sf001, "opportunities")
    root = str(tmp_path / "store")
    store = incremental.snapshot_store(spark, root)
    cuts = incremental.run_cutoffs(raw, 3)
    incremental.upsert_run(spark, raw, store, cuts[0])
    # A run that wrote its data but stopped before the commit log entry.
    partial = incremental.merge_newer(store.current(), cleaning.clean_opportunities(raw))
    partial.select("*", store.bucket().alias("_bucket")).write.mode("overwrite") \
        .partitionBy("_bucket").parquet(f"{root}/data/version=2")
    assert store.last_commit().version == 1
    got = incremental.upsert_opportunity_extracts(spark, raw, root, period_months=3)
    assert as_multiset(got.collect()) == as_multiset(snapshot.current(spark, sf001).collect())


def _stream(spark, folder, files_per_batch=1):
    return jobs.opportunity_stream(spark, folder, max_files_per_trigger=files_per_batch)


def test_streaming_snapshot_with_restart(spark, sf001, tmp_path):
    folder = str(tmp_path / "landing")
    store = incremental.snapshot_store(spark, str(tmp_path / "snap"))
    ck = str(tmp_path / "ck")
    _land_drops(spark, sf001, folder, 4, [1, 2])
    jobs.maintain_snapshot(_stream(spark, folder), store, ck)
    first = store.last_commit().version
    # Nothing new has landed: a restart commits nothing.
    jobs.maintain_snapshot(_stream(spark, folder), store, ck)
    assert store.last_commit().version == first
    # The remaining rows land; the restarted stream reads only the new files.
    _land_drops(spark, sf001, folder, 4, [3, 4])
    jobs.maintain_snapshot(_stream(spark, folder), store, ck)
    assert store.last_commit().version > first
    assert as_multiset(store.current().collect()) == as_multiset(snapshot.current(spark, sf001).collect())


def test_streaming_reports_equal_batch(spark, sf001, dropped, tmp_path):
    dims = {t: cleaning.cleaned(spark, sf001, t) for t in ("accounts", "products", "sales_teams")}
    store = incremental.snapshot_store(spark, str(tmp_path / "exec"))
    jobs.maintain_executive_summary(_stream(spark, dropped), dims, store, str(tmp_path / "ck1"))
    got = jobs.summary_from_components(spark, json.loads(store.last_commit().progress))
    assert as_multiset(got.collect()) == as_multiset(reports.executive_summary_job(spark, sf001).collect())

    counts = BucketedTable(spark, str(tmp_path / "q"), jobs._ID_COUNT_SCHEMA, "opportunity_id")
    jobs.maintain_quality_counts(_stream(spark, dropped), dims, counts, str(tmp_path / "ck2"))
    totals = json.loads(counts.last_commit().progress)
    summary = {r.rule_id: r.failed_count
               for r in quality_rules.quality_summary(quality_rules.flagged_tables(spark, sf001)).collect()}
    for rule in quality_rules.OPPORTUNITY_RULES:
        assert totals[rule.flag] == summary[rule.rule_id]


def test_streaming_jobs_on_a_folder(spark, dropped):
    late = jobs.streaming_late_row_alerts_job(spark, dropped)
    raw = read_raw(spark, dropped, "opportunities")
    hours = (F.unix_micros("ingested_at") - F.unix_micros("extracted_at")) / 3.6e9
    assert late.count() == raw.where(hours > 24).count()
    again = jobs.streaming_late_row_alerts_job(spark, dropped)
    assert again.count() == late.count()

    daily = {r.extract_day: (r.rows, r.opportunities)
             for r in jobs.streaming_daily_extract_counts_job(spark, dropped).collect()}
    pdf = raw.select(jobs.utc_date(F.col("extracted_at")).alias("d"), "opportunity_id").toPandas()
    expect = {d: (len(g), g.opportunity_id.nunique()) for d, g in pdf.groupby("d")}
    assert daily == expect


def test_small_merge_rewrites_only_its_bucket(spark, sf001, tmp_path):
    import os

    root = str(tmp_path / "bucketed")
    store = incremental.snapshot_store(spark, root)
    snap = snapshot.current(spark, sf001)
    incremental.merge_into(store, snap, 1, "first")
    one = snap.orderBy("opportunity_id").limit(1).withColumn(
        "extracted_at", F.col("extracted_at") + F.expr("INTERVAL 1 DAY")).withColumn("deal_stage", F.lit("Lost"))
    incremental.merge_into(store, one, 2, "second")
    written = [d for d in os.listdir(f"{root}/data/version=2") if d.startswith("_bucket=")]
    assert len(written) == 1
    got = store.current()
    assert got.count() == snap.count()
    first_id = one.first().opportunity_id
    assert got.where(F.col("opportunity_id") == first_id).first().deal_stage == "Lost"


def test_runs_write_only_the_rows_that_landed(spark, sf001, tmp_path):
    raw = read_raw(spark, sf001, "opportunities")
    root = str(tmp_path / "store")
    got = incremental.upsert_opportunity_extracts(spark, raw, root, period_months=3)
    assert spark.read.parquet(f"{root}/data").count() <= raw.count()
    assert as_multiset(got.collect()) == as_multiset(snapshot.current(spark, sf001).collect())


def test_buckets_of_many_versions_are_brought_into_one(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "BUCKET_VERSIONS", 3)
    raw = read_raw(spark, sf001, "opportunities")
    store = incremental.snapshot_store(spark, str(tmp_path / "store"))
    for cut in incremental.run_cutoffs(raw, 3):
        incremental.upsert_run(spark, raw, store, cut)
        assert all(len(versions) <= 3 for versions in store.layout().values())
    assert as_multiset(store.current().collect()) == as_multiset(snapshot.current(spark, sf001).collect())
