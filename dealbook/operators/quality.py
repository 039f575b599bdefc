"""Generic data-quality checks and report assembly.

A check is a non-NULL boolean column that is true on a failing row. All checks
of one table are added to one projection, so the table is scanned once
whatever the number of rules; the summary is one aggregate over those flags
and the detail explodes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealbook.operators.joins import left_join_dimension

SEVERITY_RANK = {"Critical": 1, "High": 2, "Medium": 3, "Low": 4}


def repeated_key(df: DataFrame, keys: Sequence[str], flag: str, counted: DataFrame | None = None) -> DataFrame:
    """Add `flag`: true on every row whose key occurs on more than one row,
    the first copy included; NULL keys equal each other. Where `df` was derived
    from a table row by row, that table can be `counted` instead, at less cost.

    Counts are aggregated first (map-side combined, so a hot key costs one
    row per task) and those of repeated keys joined back null-safely; a key
    holding a large share of the rows is then a skewed join partition, which
    adaptive execution splits, rather than one window partition held by a
    single task."""
    counts = ((df if counted is None else counted).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
                .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_n"))
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(counts[f"_k{i}"])
        cond = c if cond is None else cond & c
    joined = df.join(counts, cond, "left")
    return joined.withColumn(flag, F.col("_n").isNotNull()).drop(
        "_n", *[f"_k{i}" for i in range(len(keys))])


def not_accepted(c: Column, values: Sequence[str]) -> Column:
    """True when a value is NULL or not one of `values` (exact match)."""
    return ~F.coalesce(c.isin(list(values)), F.lit(False))


def missing_parent(df: DataFrame, col: str, parent: DataFrame, parent_key: str,
                   flag: str, row_id: str) -> DataFrame:
    """Add `flag`: true when `col` is set but equals no `parent_key` value.
    Parent keys are deduplicated first, so repeated parents cannot multiply
    fact rows; rows without a key are spread by `row_id`."""
    keys = parent.select(F.col(parent_key).alias(col)).distinct().withColumn("_known", F.lit(True))
    joined = left_join_dimension(df, keys, col, [("_known", "_found")], row_id)
    return joined.withColumn(flag, F.col(col).isNotNull() & F.col("_found").isNull()).drop("_found")


def required_when(c: Column, cond: Column) -> Column:
    """True when `cond` holds and the value is missing."""
    return F.coalesce(cond, F.lit(False)) & c.isNull()


def not_positive(c: Column, cond: Column | None = None) -> Column:
    """True when the value is missing, zero or negative (under `cond`)."""
    bad = F.coalesce(c <= 0, F.lit(True))
    return bad if cond is None else (F.coalesce(cond, F.lit(False)) & bad)


def out_of_order(earlier: Column, later: Column) -> Column:
    """True when both values are present and `later` is before `earlier`."""
    return F.coalesce(later < earlier, F.lit(False))


@dataclass(frozen=True)
class Rule:
    """One quality rule: where it runs, how severe a failure is, and how it is
    described in reports. The failing-row predicate is the boolean column
    named `flag` on the table's flagged frame."""

    rule_id: str
    number: int
    table: str
    record_id: str
    flag: str
    severity: str
    rule_name: str
    issue_description: str
    recommended_action: str


def summary_counts(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with its failed_count, from one pass over the flagged
    table. A rule whose flag the table lacks is the one on repeated record ids:
    rows and failures are then counted per id first, and added up."""
    counted = [r for r in rules if r.flag in flagged.columns]
    repeats = [r for r in rules if r.flag not in flagged.columns]
    counts = flagged
    if repeats:
        counts = flagged.groupBy(repeats[0].record_id).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(r.flag)).alias(r.flag) for r in counted])
        totals = [F.sum(r.flag).alias(r.rule_id) for r in counted]
        totals += [F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))).alias(r.rule_id) for r in repeats]
    else:
        totals = [F.count_if(F.col(r.flag)).alias(r.rule_id) for r in counted]
    counts = counts.agg(*totals).na.fill(0)
    stack = F.inline(F.array(*[
        F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(r.rule_id).alias("failed_count"))
        for r in rules]))
    return counts.select(stack)


def detail_rows(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule and failing row of the flagged table (repeats kept)."""
    entries = [
        F.when(F.col(r.flag), F.struct(
            F.lit(r.rule_id).alias("rule_id"),
            F.lit(r.rule_name).alias("rule_name"),
            F.lit(r.table).alias("table_name"),
            F.lit(r.severity).alias("severity"),
            F.col(r.record_id).cast("string").alias("record_id"),
            F.lit(r.issue_description).alias("issue_description"),
            F.lit(r.recommended_action).alias("recommended_action")))
        for r in rules]
    failing = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return flagged.select(F.inline(failing))
