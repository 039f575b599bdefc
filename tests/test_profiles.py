"""Table profiles against counts in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from dealbook.operators.profile import profile_table, profile_tables
from dealbook.plans import profiling


def plain_profile(name, columns, rows):
    repeats = sum(n - 1 for n in Counter(rows).values())
    return {(name, c, i + 1, len(rows), len(columns), sum(r[i] is None for r in rows), repeats)
            for i, c in enumerate(columns)}


def test_profile_equals_plain_counts(spark):
    rng = random.Random(2)
    wide = [f"c {i}" for i in range(130)]
    tables = {
        "few": (["a", "b.c"], [(rng.choice([None, "x", ""]), rng.choice([None, 1])) for _ in range(200)]),
        "wide": (wide, [tuple(rng.choice([None, "1"]) if j == i else "0" for j in range(130)) for i in range(130)] * 2),
        "distinct": (["a"], [(str(i),) for i in range(50)]), "empty": (["a", "b"], [])}
    frames = {n: spark.createDataFrame(rows, ", ".join(f"`{c}` {'int' if c == 'b.c' else 'string'}" for c in columns))
              for n, (columns, rows) in tables.items()}
    got = {tuple(r) for r in profile_tables(frames).collect()}
    assert got == set().union(*[plain_profile(n, *t) for n, t in tables.items()])


def test_stored_tables_are_profiled_as_they_are(spark, odd_dir):
    for job in (profiling.profile_raw_tables_job, profiling.profile_cleaned_tables_job):
        got = {tuple(r) for r in job(spark, odd_dir).where("table_name = 'accounts'").collect()}
        df = (spark.read.parquet(f"{odd_dir}/accounts.parquet") if job is profiling.profile_raw_tables_job
              else profiling.cleaned(spark, odd_dir, "accounts"))
        assert got == plain_profile("accounts", df.columns, [tuple(r) for r in df.collect()])


def test_only_repeated_rows_are_shuffled_whole(spark, tmp_path):
    spark.range(1000).selectExpr("id % 999 as id", "repeat(cast(id % 999 as string), 50) as long_text").write.parquet(
        str(tmp_path / "t"))
    profile = profile_table("t", spark.read.parquet(str(tmp_path / "t")))
    assert {r.duplicate_rows for r in profile.collect()} == {1}
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan  # the rows stay where they are read
