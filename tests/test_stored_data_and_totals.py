"""Large amounts, headers as stored, repeated cleaning and a damaged commit log."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dealbook.functions.numeric import money_total
from dealbook.operators.graph import connected_components
from dealbook.plans.cleaning import clean_opportunities
from dealbook.plans.reports import top_accounts_by_revenue
from dealbook.sources.store import VersionedTable, workspace_dir
from dealbook.sources.tables import read_raw


def test_large_amounts_are_not_dropped(spark):
    def total(*values):
        rows = spark.createDataFrame([(v,) for v in values], "v double")
        return rows.agg(money_total(F.col("v"))).first()[0]
    assert total(1e29, 5.0) == 1e29
    assert total(*[0.1] * 30, None) == 3.0
    assert total(0.005) == 0.01 and total(None) is None and total(1e300) == 1e300


def test_equal_rounded_revenue_ranks_by_name(spark):
    rows = [("b", "Won", 100.004), ("a", "Won", 100.001), ("c", "Lost", 7.0)]
    top = top_accounts_by_revenue(spark.createDataFrame(rows, "account string, deal_stage string, close_value double"))
    assert [(r.rank, r.account, r.closed_won_revenue) for r in top.orderBy("rank").collect()] == [
        (1, "a", 100.0), (2, "b", 100.0), (3, "c", 0.0)]


def test_padded_header_is_read(spark):
    folder = f"{workspace_dir(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame([("Acme", "x")], "` Account ` string, sector string").write.parquet(
        f"{folder}/accounts.parquet")
    row = read_raw(spark, folder, "accounts").first()
    assert (row.account, row.sector, row.employees) == ("Acme", "x", None)


def test_cleaning_twice_changes_nothing(spark):
    at = dt.datetime(2025, 1, 1)
    raw = spark.createDataFrame(
        [("A1", "Ann", "P", None, "none", "2025-01-02", None, "5", at, at)],
        "opportunity_id string, sales_agent string, product string, account string, deal_stage string, "
        "engage_date string, close_date string, close_value string, extracted_at timestamp, ingested_at timestamp")
    once = clean_opportunities(raw)
    assert once.first().deal_stage == "None"
    assert clean_opportunities(once).collect() == once.collect()


def test_damaged_commit_log_is_an_error(spark):
    rows = spark.createDataFrame([(1,)], "id bigint")
    root = f"{workspace_dir(spark)}/{uuid.uuid4().hex}"
    table = VersionedTable(spark, root, rows.schema)
    assert table.current().collect() == []
    table.commit(rows, 1, "p")
    assert table.last_commit().progress == "p"
    folder = f"{root}/_commits".removeprefix("file:")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):  # damaged on purpose for this test
            with open(f"{folder}/{name}", "wb") as f:
                f.write(b"damaged")
            crc = f"{folder}/.{name}.crc"
            if os.path.exists(crc):
                os.remove(crc)
    with pytest.raises(Exception):
        table.current().collect()


def test_long_chain_is_one_group(spark):
    names = [f"n{i * 617 % 1000:04d}" for i in range(1000)]
    links = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in [*names, "zz"]], "node string")
    groups = connected_components(links, nodes).groupBy("component").count().collect()
    assert sorted(tuple(r) for r in groups) == [("n0000", 1000), ("zz", 1)]
