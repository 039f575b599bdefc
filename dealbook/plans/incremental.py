"""Incremental merge of newly landed export rows into the stored snapshot.

Each run reads only the rows that landed (by ingested_at) after the last
committed run and up to the run's cutoff, cleans them, and merges them into
the stored current table: per opportunity_id the row with the greatest
extracted_at wins, so a late but older row changes nothing and an exact
repeat changes nothing. The table is stored in hash buckets of
opportunity_id; a run adds its rows to the buckets they fall in, where readers
take the newest of each id, and rewrites a bucket only when many runs have added
to it. Those buckets and the run's progress marker (its cutoff) are committed
together as one new version. A run that stops before that commit leaves no visible
trace, and its rerun neither loses nor applies rows twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.dates import utc_date
from dealbook.plans.cleaning import clean_opportunities
from dealbook.plans.snapshot import current_snapshot
from dealbook.sources.store import BucketedTable, job_dir
from dealbook.sources.tables import read_raw

# Version of the store layout; a new number starts a fresh store.
STORE_FORMAT = 3
# Hash buckets of the stored snapshot; each merge writes only the buckets
# its rows touch.
SNAPSHOT_BUCKETS = 16
# Versions whose rows a bucket may hold; the next merge brings them into one.
BUCKET_VERSIONS = 16

SNAPSHOT_SCHEMA_DDL = (
    "opportunity_id string, sales_agent string, product string, account string, "
    "deal_stage string, engage_date date, close_date date, close_value double, "
    "extracted_at timestamp, ingested_at timestamp")


def _micros(ts: dt.datetime) -> int:
    """Microseconds since the epoch of an aware datetime."""
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


class SnapshotTable(BucketedTable):
    """The stored current snapshot. A bucket with rows of one version holds one
    row per opportunity; of several, the newest row counts."""

    def read_buckets(self, buckets) -> DataFrame:
        rows, layout = super().read_buckets(buckets), self.layout()
        return current_snapshot(rows) if any(len(layout.get(b, [])) > 1 for b in buckets) else rows


def snapshot_store(spark: SparkSession, root: str, buckets: int = SNAPSHOT_BUCKETS) -> SnapshotTable:
    """The stored current snapshot, bucketed by opportunity_id so a merge
    writes only the buckets its new rows fall in."""
    schema = spark.createDataFrame([], SNAPSHOT_SCHEMA_DDL).schema
    return SnapshotTable(spark, root, schema, "opportunity_id", buckets)


def merge_into(store: SnapshotTable, changes: DataFrame, version: int, progress: str) -> None:
    """Merge cleaned `changes` into the stored snapshot as the new version. They
    are added to the buckets they fall in; new buckets, and those that hold
    `BUCKET_VERSIONS` versions, are written as one row per opportunity."""
    layout, touched = store.layout(), store.touched_buckets(changes)
    added = [b for b in touched if 0 < len(layout.get(b, [])) < BUCKET_VERSIONS]
    whole = [b for b in touched if b not in added]
    rows = changes.where(store.bucket().isin(added))
    if whole:
        merged = merge_newer(store.read_buckets(whole), changes.where(store.bucket().isin(whole)))
        rows = merged.unionByName(rows) if added else merged
    store.commit_buckets(rows, whole, version, progress, added)


def merge_newer(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored snapshot with newer versions from `changes` applied."""
    return current_snapshot(stored.unionByName(changes))


def upsert_run(spark: SparkSession, raw: DataFrame, store: BucketedTable,
               cutoff_micros: int) -> bool:
    """Merge rows with ingested_at after the committed marker and at or before
    `cutoff_micros` (microseconds since the epoch). Returns False when the
    store has already progressed past this cutoff."""
    last = store.last_commit()
    done = int(last.progress) if last is not None and last.progress is not None else None
    if done is not None and done >= cutoff_micros:
        return False
    # Compared as timestamps, the bounds reach the Parquet scan.
    landed = F.col("ingested_at")
    new_rows = raw.where(landed <= F.timestamp_micros(F.lit(cutoff_micros)))
    if done is not None:
        new_rows = new_rows.where(landed > F.timestamp_micros(F.lit(done)))
    merge_into(store, clean_opportunities(new_rows), (last.version + 1) if last else 1, str(cutoff_micros))
    return True


def run_cutoffs(raw: DataFrame, period_months: int = 3) -> list[int]:
    """Run cutoffs covering all landed rows: the start of every period of
    `period_months` calendar months after the first arrival, then the last
    arrival. Only the two bounds are read to the driver."""
    # Bounds are taken as epoch microseconds and a UTC date inside Spark, so
    # the driver's local time zone plays no part.
    b = raw.agg(F.min(utc_date(F.col("ingested_at"))).alias("first_day"),
                F.max(F.unix_micros("ingested_at")).alias("hi")).first()
    if b["first_day"] is None:
        return []
    lo, hi_micros = b["first_day"], int(b["hi"])
    cuts = []
    y, m = lo.year, lo.month
    while True:
        m += period_months
        while m > 12:
            y, m = y + 1, m - 12
        c = _micros(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc)) - 1
        if c >= hi_micros:
            break
        cuts.append(c)
    return cuts + [hi_micros]


def upsert_opportunity_extracts(spark: SparkSession, raw: DataFrame, root: str,
                                period_months: int = 3) -> DataFrame:
    """Bring the stored snapshot up to date run by run and return it."""
    store = snapshot_store(spark, root)
    for cut in run_cutoffs(raw, period_months):
        upsert_run(spark, raw, store, cut)
    return store.current()


def upsert_opportunity_extracts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "opportunities")
    root = job_dir(spark, source_dir, f"upsert_opportunity_extracts/format-{STORE_FORMAT}")
    return upsert_opportunity_extracts(spark, raw, root)
