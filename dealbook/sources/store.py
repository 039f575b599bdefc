"""Where jobs keep what they write, and how they replace it safely.

Jobs write into a workspace on shared storage: the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a test)
does the library fall back to a folder under the SQL warehouse directory.

Two write disciplines are offered:

* ``write_table`` replaces a table in place (Spark's overwrite commit). A rerun
  after a stop overwrites whatever a stopped run left behind.
* ``VersionedTable`` keeps immutable numbered versions plus an append-only
  commit log. A version becomes visible only when its log entry is appended,
  and that entry also carries the job's progress marker, so data and progress
  commit together. Incremental and streaming jobs use it for exactly-once
  results across stops and restarts.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FALLBACK = "dealbook-work"
# Stored tables are written once and read a few times: smaller files are worth the packing.
_COMPRESSION = "zstd"


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{_FALLBACK}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; the cluster's
    setting is used as is, and only an unset one is filled in."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{workspace_dir(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Output folder of one job for one input folder. Different inputs never
    share outputs, so runs over different data cannot overwrite each other."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{workspace_dir(spark)}/{tag}/{job}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table, replacing any earlier version, and return it read back."""
    df.write.mode("overwrite").parquet(path, compression=_COMPRESSION)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to a new folder of the workspace and read
    it back. This cuts lineage on storage every executor shares and gives the
    planner the real size, where a checkpointed frame keeps an estimate that
    multiplies with each join of an iterated plan."""
    path = f"{workspace_dir(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("progress", T.StringType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("buckets", T.StringType(), True),
])


@dataclass(frozen=True)
class Commit:
    version: int
    progress: str | None


class VersionedTable:
    """Immutable table versions with an append-only commit log.

    Layout: ``<root>/data/version=<n>`` holds each version's rows and
    ``<root>/_commits`` one row per committed version with the caller's
    progress marker. Uncommitted version folders (from a stopped run) are
    never read and are overwritten when that version number is written again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _data(self, version: int) -> str:
        return f"{self.root}/data/version={version}"

    def _commits(self) -> DataFrame:
        """The commit log, empty before the first commit. Any other failure to
        read it is raised: taken for an empty log, it would lose stored rows."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def last_commit(self) -> Commit | None:
        row = self._commits().orderBy(F.col("version").desc()).select("version", "progress").first()
        return Commit(row["version"], row["progress"]) if row else None

    def is_committed(self, version: int) -> bool:
        return self._commits().where(F.col("version") == version).limit(1).count() > 0

    def current(self) -> DataFrame:
        """Rows of the latest committed version; empty before the first."""
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._data(last.version))

    def commit(self, df: DataFrame, version: int, progress: str | None) -> None:
        """Write version ``version`` in full, then publish it with its progress
        marker in one append to the commit log."""
        df.select([f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            self._data(version))
        self._append_log(version, progress, None)

    def _append_log(self, version: int, progress: str | None, buckets: str | None) -> None:
        entry = self.spark.createDataFrame(
            [(version, progress, buckets)], "version bigint, progress string, buckets string"
        ).select("version", "progress", F.current_timestamp().alias("committed_at"), "buckets")
        entry.coalesce(1).write.mode("append").parquet(self._log)


class BucketedTable(VersionedTable):
    """A versioned table keyed on one column, stored by hash bucket: a commit
    writes only the buckets its rows fall in, under a new version folder, and
    either replaces a bucket's rows or adds to them. Its commit-log entry lists
    every bucket with the versions that hold its rows. A reader needs the newest
    entry alone, so a merge of a small batch into a large table writes a few
    buckets instead of the whole table, and data and progress still commit
    together."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str,
                 buckets: int = 16):
        super().__init__(spark, root, schema)
        self.key = key
        self.buckets = buckets

    def bucket(self) -> Column:
        """The bucket of a row, from its key."""
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def touched_buckets(self, df: DataFrame) -> list[int]:
        """Buckets holding rows of `df` (at most `buckets` values reach the
        driver)."""
        return sorted(r[0] for r in df.select(self.bucket().alias("b")).distinct().collect())

    def layout(self) -> dict[int, list[int]]:
        """Bucket -> committed versions that hold its rows, as the newest log
        entry lists them."""
        row = self._commits().orderBy(F.col("version").desc()).select("buckets").first()
        entries = row["buckets"].split(",") if row and row["buckets"] else []
        return {int(b): [int(v) for v in versions.split("+")] for b, versions in (e.split(":") for e in entries)}

    def read_buckets(self, buckets) -> DataFrame:
        """Current rows of the given buckets: one scan of exactly the bucket
        folders of their committed versions (every committed bucket holds at
        least one row, so each folder exists)."""
        layout = self.layout()
        paths = [f"{self._data(v)}/_bucket={b}" for b in sorted(set(buckets)) for v in layout.get(b, [])]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        return self.read_buckets(range(self.buckets))

    def commit_buckets(self, rows: DataFrame, buckets, version: int, progress: str | None, added=()) -> None:
        """Write the complete new contents of `buckets`, and further rows of the
        buckets `added`, as version `version`, then publish them with the
        progress marker in one log append."""
        layout = self.layout()
        layout |= {b: [version] for b in buckets} | {b: [*layout.get(b, []), version] for b in added}
        # Rows are gathered by bucket to write few files; Spark splits a bucket
        # too large for one task.
        (rows.select(*[f.name for f in self.schema.fields], self.bucket().alias("_bucket"))
             .hint("rebalance", F.col("_bucket"))
             .write.mode("overwrite").partitionBy("_bucket").parquet(self._data(version)))
        self._append_log(version, progress, ",".join(f"{b}:{'+'.join(map(str, v))}" for b, v in sorted(layout.items())))
