"""Jobs that read the opportunities several times write them once, with no more
columns than they need."""

from __future__ import annotations

from dealbook.plans import outcomes, quality_rules, reporting, snapshot


def test_deal_history_reads_the_snapshot_once(spark, sf001):
    features = outcomes.deal_history_features(snapshot.current(spark, sf001))
    plan = features._jdf.queryExecution().toString()
    assert "intermediate" in plan and "opportunities.parquet" not in plan


def test_stored_flags_do_not_repeat_the_opportunities(spark, sf001, tmp_path):
    work = str(tmp_path)
    reporting.write_reporting_tables(reporting._raw_tables(spark, sf001), work)
    stored = spark.read.parquet(f"{work}/flagged_opportunities")
    assert stored.columns == ["opportunity_id", *quality_rules.FLAG_COLUMNS]
    assert stored.count() == spark.read.parquet(f"{sf001}/opportunities.parquet").count()
