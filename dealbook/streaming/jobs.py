"""Structured Streaming jobs over the opportunity export rows.

Every job reads the export table as a file stream with its declared schema,
keeps its progress in a checkpoint folder, and writes through either Spark's
exactly-once file sink or ``foreachBatch`` into a versioned table whose
version number is the micro-batch id. Tables keyed by opportunity are
bucketed by its hash, so a micro-batch rewrites only the buckets it touches. A batch replayed after a stop finds
its version already committed and is skipped, so a restart neither loses nor
double-counts rows. Late rows are never dropped: no job sets a watermark
that would discard them, because every rule here must count a row however
late it lands.

The ``*_job(spark, source_dir)`` functions run a job until the rows present
now are processed (an ``availableNow`` trigger) and return its result table;
run again later, they resume from the checkpoint and process only new files.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealbook.functions.dates import hours_between, utc_date
from dealbook.functions.numeric import LARGE_AMOUNT, money_round, money_sum, ratio_half_up
from dealbook.functions.parse import MONEY
from dealbook.plans.cleaning import clean_opportunities, cleaned
from dealbook.plans.incremental import merge_into, snapshot_store
from dealbook.plans.quality_rules import FLAG_COLUMNS, OPPORTUNITY_RULES, flag_opportunities
from dealbook.plans.reports import EXECUTIVE, enrich
from dealbook.plans.snapshot import current_snapshot
from dealbook.sources.store import BucketedTable, VersionedTable, job_dir
from dealbook.sources.tables import as_declared, read_stored


# Version of the layout of checkpoints and stores kept by these jobs. A job
# whose state layout changes gets a new number, so it starts from fresh
# folders instead of resuming from state written by an older plan.
STATE_FORMAT = 3


def _state_root(spark: SparkSession, source_dir: str, job: str) -> str:
    return job_dir(spark, source_dir, f"streaming/{job}/format-{STATE_FORMAT}")


def stream_path(source_dir: str, name: str) -> str:
    """A glob naming exactly one table, so a single file and a folder of part
    files both stream."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def opportunity_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The export rows as a stream, in the order their files landed, with stored
    headers read as in the batch jobs."""
    reader = spark.readStream.schema(read_stored(spark, source_dir, "opportunities").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_declared(reader.parquet(stream_path(source_dir, "opportunities")), "opportunities")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a streaming write, process everything available, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------ current snapshot

def maintain_snapshot(stream: DataFrame, store: BucketedTable, checkpoint: str) -> None:
    """Keep `store` equal to the newest version of every opportunity seen."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        merge_into(store, batch, batch_id, str(batch_id))

    run_until_caught_up(clean_opportunities(stream).writeStream.foreachBatch(merge), checkpoint)


def streaming_current_opportunities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _state_root(spark, source_dir, "current_opportunities")
    store = snapshot_store(spark, f"{root}/table")
    maintain_snapshot(opportunity_stream(spark, source_dir), store, f"{root}/checkpoint")
    return store.current()


# ------------------------------------------------------------ executive summary

# Money is kept as the batch reports add it: amounts below 1e15 exactly (_sum),
# larger ones as doubles (_large, with their number).
_COUNTS = ["n", "won", "lost", "open", "missing", "rev_terms", "rev_large_terms", "pipe_terms",
           "pipe_large_terms", "days_sum", "days_n"]
_EXACT = ["rev_sum", "pipe_sum"]
_LARGE = ["rev_large", "pipe_large"]


def _money_parts(value: Column, name: str, s: Column) -> list[Column]:
    small = F.abs(value) < F.lit(LARGE_AMOUNT)
    return [(F.coalesce(money_sum(F.when(small, value)), F.lit(0).cast(MONEY)) * s).alias(f"{name}_sum"),
            (F.count(value) * s).alias(f"{name}_terms"),
            (F.coalesce(F.sum(F.when(~small, value)), F.lit(0.0)) * s).alias(f"{name}_large"),
            (F.count_if(~small) * s).alias(f"{name}_large_terms")]


def _money(name: str) -> Column:
    large = F.when(F.col(f"{name}_large_terms") > 0, F.col(f"{name}_large")).otherwise(F.lit(0.0))
    return F.when(F.col(f"{name}_terms") > 0, money_round(F.col(f"{name}_sum").cast(MONEY)) + large)


def _signed_components(enriched: DataFrame, sign: int) -> DataFrame:
    """Additive parts of the executive KPIs over enriched rows, times `sign`."""
    s = F.lit(sign)
    won, open_ = F.col("is_won") == 1, F.col("is_open") == 1
    closed = (F.col("is_won") + F.col("is_lost")) > 0
    rev = F.when(won, F.col("close_value")).otherwise(F.lit(0.0))
    pipe = F.when(open_, F.col("estimated_opportunity_value")).otherwise(F.lit(0.0))
    days = F.when(closed, F.col("days_to_close"))
    return enriched.agg(
        (F.count(F.lit(1)) * s).alias("n"),
        (F.coalesce(F.sum("is_won"), F.lit(0)) * s).alias("won"),
        (F.coalesce(F.sum("is_lost"), F.lit(0)) * s).alias("lost"),
        (F.coalesce(F.sum("is_open"), F.lit(0)) * s).alias("open"),
        (F.coalesce(F.sum("is_missing_account"), F.lit(0)) * s).alias("missing"),
        *_money_parts(rev, "rev", s),
        *_money_parts(pipe, "pipe", s),
        (F.coalesce(F.sum(days), F.lit(0)) * s).alias("days_sum"),
        (F.count(days) * s).alias("days_n"))


def _add(acc: dict, row) -> dict:
    return ({k: int(acc.get(k, 0)) + int(row[k]) for k in _COUNTS}
            | {k: str(Decimal(acc.get(k, "0")) + row[k]) for k in _EXACT}
            | {k: acc.get(k, 0.0) + row[k] for k in _LARGE})


def summary_from_components(spark: SparkSession, acc: dict) -> DataFrame:
    """The executive summary row from accumulated components, with the same
    NULL and rounding rules as the batch report."""
    row = ([int(acc.get(k, 0)) for k in _COUNTS] + [acc.get(k, "0") for k in _EXACT]
           + [float(acc.get(k, 0.0)) for k in _LARGE])
    df = spark.createDataFrame([tuple(row)], ", ".join(
        [f"{k} bigint" for k in _COUNTS] + [f"{k} string" for k in _EXACT] + [f"{k} double" for k in _LARGE]))
    empty = F.col("n") == 0
    won, lost = F.col("won"), F.col("lost")
    return df.select(
        F.col("n").alias("total_opportunities"),
        F.when(~empty, won).alias("won_opportunities"),
        F.when(~empty, lost).alias("lost_opportunities"),
        F.when(~empty, F.col("open")).alias("open_opportunities"),
        _money("rev").alias("closed_won_revenue"),
        _money("pipe").alias("estimated_open_pipeline_value"),
        ratio_half_up(won, won + lost, 4).alias("win_rate"),
        ratio_half_up(F.col("days_sum"), F.col("days_n"), 2).alias("avg_days_to_close"),
        F.when(~empty, F.col("missing")).alias("opportunities_missing_account"),
    ).select(*EXECUTIVE)


def maintain_executive_summary(stream: DataFrame, dims: dict[str, DataFrame],
                               store: BucketedTable, checkpoint: str) -> None:
    """Keep the snapshot and the additive KPI components current. A newer
    version of an opportunity retracts its old version's contribution and
    adds its own; the components ride in the same commit as the snapshot."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        batch = batch.persist()
        try:
            _apply_summary_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply_summary_batch(batch: DataFrame, batch_id: int) -> None:
        last = store.last_commit()
        acc = json.loads(last.progress) if last and last.progress else {}
        buckets = store.touched_buckets(batch)
        prior = store.read_buckets(buckets)
        incoming = current_snapshot(batch)
        prev = prior.select("opportunity_id", F.col("extracted_at").alias("_prev_at"))
        winners = (incoming.join(prev, "opportunity_id", "left")
                   .where(F.col("_prev_at").isNull() | (F.col("extracted_at") > F.col("_prev_at")))
                   .drop("_prev_at"))
        ids = winners.select("opportunity_id")
        replaced = prior.join(ids, "opportunity_id", "left_semi")
        plus = _signed_components(enrich(winners, dims["accounts"], dims["products"], dims["sales_teams"]), 1)
        minus = _signed_components(enrich(replaced, dims["accounts"], dims["products"], dims["sales_teams"]), -1)
        acc = _add(_add(acc, plus.first()), minus.first())
        rows = prior.join(ids, "opportunity_id", "left_anti").unionByName(winners)
        store.commit_buckets(rows, buckets, batch_id, json.dumps(acc))

    run_until_caught_up(clean_opportunities(stream).writeStream.foreachBatch(apply), checkpoint)


def streaming_executive_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _state_root(spark, source_dir, "executive_summary")
    store = snapshot_store(spark, f"{root}/table")
    dims = {t: cleaned(spark, source_dir, t) for t in ("accounts", "products", "sales_teams")}
    maintain_executive_summary(opportunity_stream(spark, source_dir), dims, store, f"{root}/checkpoint")
    last = store.last_commit()
    return summary_from_components(spark, json.loads(last.progress) if last and last.progress else {})


# ------------------------------------------------------------ daily counts

_DAY_SCHEMA = T.StructType([T.StructField("extract_day", T.DateType()),
                            T.StructField("value", T.LongType())])


def _keyed_replace(store: VersionedTable, key: str):
    """foreachBatch function replacing the stored rows of every key updated
    in the batch (update-mode output carries each key's new total)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        fresh = batch.select(key, "value").persist()
        try:
            kept = store.current().join(fresh.select(key), key, "left_anti")
            store.commit(kept.unionByName(fresh), batch_id, str(batch_id))
        finally:
            fresh.unpersist()
    return apply


def streaming_daily_extract_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct opportunities per UTC export day. The per-day totals
    are small keyed tables; the distinct count keeps one state entry per
    (day, opportunity) in the streaming state store."""
    root = _state_root(spark, source_dir, "daily_extract_counts")
    stream = opportunity_stream(spark, source_dir).select(
        utc_date(F.col("extracted_at")).alias("extract_day"), "opportunity_id")
    rows_store = VersionedTable(spark, f"{root}/rows", _DAY_SCHEMA)
    ids_store = VersionedTable(spark, f"{root}/opportunities", _DAY_SCHEMA)
    rows = stream.groupBy("extract_day").agg(F.count(F.lit(1)).alias("value"))
    run_until_caught_up(rows.writeStream.outputMode("update")
                        .foreachBatch(_keyed_replace(rows_store, "extract_day")), f"{root}/checkpoint_rows")
    ids = (stream.dropDuplicates(["extract_day", "opportunity_id"])
           .groupBy("extract_day").agg(F.count(F.lit(1)).alias("value")))
    run_until_caught_up(ids.writeStream.outputMode("update")
                        .foreachBatch(_keyed_replace(ids_store, "extract_day")), f"{root}/checkpoint_ids")
    return (rows_store.current().withColumnRenamed("value", "rows")
            .join(ids_store.current().withColumnRenamed("value", "opportunities"), "extract_day", "full_outer")
            .select("extract_day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("opportunities", F.lit(0)).cast("bigint").alias("opportunities")))


# ------------------------------------------------------------ quality counts

_ID_COUNT_SCHEMA = T.StructType([T.StructField("opportunity_id", T.StringType()),
                                 T.StructField("rows", T.LongType())])


def _repeat_contribution(n: Column) -> Column:
    """Rows an id with n copies adds to the repeated-id rule: all copies once
    it repeats, none before."""
    return F.when(n > 1, n).otherwise(F.lit(0))


def maintain_quality_counts(stream: DataFrame, dims: dict[str, DataFrame],
                            store: BucketedTable, checkpoint: str) -> None:
    """Keep per-id row counts (for the repeated-id rule) and the running
    failure count of every opportunity rule. Each micro-batch is reduced to
    one row per id before it meets the stored counts, and only the change in
    each rule's count is added, all in JVM-side aggregates."""
    others = FLAG_COLUMNS[1:]

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        batch = batch.persist()
        try:
            _apply_counts_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply_counts_batch(batch: DataFrame, batch_id: int) -> None:
        last = store.last_commit()
        acc = json.loads(last.progress) if last and last.progress else {}
        flagged = flag_opportunities(batch, dims["accounts"], dims["products"], dims["sales_teams"],
                                     count_repeats=False)
        per_id = flagged.groupBy("opportunity_id").agg(
            F.count(F.lit(1)).alias("_b"), *[F.count_if(F.col(f)).alias(f) for f in others])
        buckets = store.touched_buckets(batch)
        old = store.read_buckets(buckets)
        joined = (per_id.join(old, "opportunity_id", "left")
                  .withColumn("_old", F.coalesce("rows", F.lit(0)))
                  .withColumn("_new", F.col("_old") + F.col("_b")))
        delta = joined.agg(
            F.coalesce(F.sum(_repeat_contribution(F.col("_new")) - _repeat_contribution(F.col("_old"))),
                       F.lit(0)).alias("r1"),
            *[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in others]).first()
        totals = {f: int(acc.get(f, 0)) + int(delta[f]) for f in FLAG_COLUMNS}
        counts = (old.join(per_id.select("opportunity_id"), "opportunity_id", "left_anti")
                  .unionByName(joined.select("opportunity_id", F.col("_new").cast("long").alias("rows"))))
        store.commit_buckets(counts, buckets, batch_id, json.dumps(totals))

    rows = clean_opportunities(stream)
    run_until_caught_up(rows.writeStream.foreachBatch(apply), checkpoint)


def streaming_quality_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunity rule failures, maintained as rows stream in: R2-R11 are
    per-row flags against the static cleaned dimensions; R1 uses the stored
    per-id row counts."""
    root = _state_root(spark, source_dir, "quality_counts")
    dims = {t: cleaned(spark, source_dir, t) for t in ("accounts", "products", "sales_teams")}
    store = BucketedTable(spark, f"{root}/id_counts", _ID_COUNT_SCHEMA, "opportunity_id")
    maintain_quality_counts(opportunity_stream(spark, source_dir), dims, store, f"{root}/checkpoint")
    last = store.last_commit()
    totals = json.loads(last.progress) if last and last.progress else {}
    rows = [(r.rule_id, int(totals.get(r.flag, 0))) for r in OPPORTUNITY_RULES]
    return spark.createDataFrame(rows, "rule_id string, failed_count bigint")


# ------------------------------------------------------------ late rows

def late_row_alerts(stream: DataFrame, hours: float = 24.0) -> DataFrame:
    delay = hours_between(F.col("extracted_at"), F.col("ingested_at"))
    return (stream.where(delay > hours)
            .select("opportunity_id", "extracted_at", "ingested_at", delay.alias("delay_hours")))


def streaming_late_row_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append an alert per row landing over a day late; Spark's file sink
    commits each batch's files in its log, so replays add no duplicates."""
    root = _state_root(spark, source_dir, "late_row_alerts")
    alerts = late_row_alerts(opportunity_stream(spark, source_dir))
    run_until_caught_up(alerts.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{root}/alerts"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/alerts")
