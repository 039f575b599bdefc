"""The reporting layer: stored tables, named views, CSV exports and the
end-to-end job from raw exports to reports.

``raw_to_reports`` and ``csv_to_reports`` run the whole chain. They write each
table once (cleaned tables, current snapshot, quality reports) and read the
written files back for the next step, so nothing upstream is computed twice and
lineage stays short; the stored tables are names for these same files. Every output is replaced in full on each run, so a
rerun after a stop leaves the same tables and exports as an uninterrupted
run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.plans import quality_rules, reports
from dealbook.plans.cleaning import CLEANERS
from dealbook.plans.snapshot import current_snapshot
from dealbook.sources.csv import read_csv, read_lines, write_csv
from dealbook.sources.exports import read_csv_exports
from dealbook.sources.store import job_dir, write_table
from dealbook.sources.tables import (
    RAW_TABLES,
    MissingInputError,
    default_manifest,
    read_raw,
    require_inputs,
)

STORED_TABLES = ("accounts", "products", "sales_teams", "opportunities",
                 "data_quality_summary", "data_quality_detail")
VIEWS = ("vw_data_quality_summary", "vw_executive_summary", "vw_product_performance",
         "vw_sales_performance", "vw_sales_pipeline_enriched")

# Reports exported in the order of their keys.
EXPORT_ORDER = {"vw_product_performance": ["product", "series"],
                "vw_sales_performance": ["sales_agent", "manager", "regional_office"]}


# ------------------------------------------------------------ inputs

def check_inputs_present(spark: SparkSession, manifest: Mapping[str, str],
                         strict: bool = False) -> DataFrame:
    """One row per manifest entry: whether a readable table is there and its
    row count. The strict form fails first, naming every absent table."""
    if strict:
        require_inputs(spark, manifest)
    rows = []
    for name in sorted(manifest):
        try:
            count = spark.read.parquet(manifest[name]).count()
            rows.append((name, True, count))
        except Exception:
            rows.append((name, False, None))
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint")


def check_inputs_present_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_inputs_present(spark, default_manifest(source_dir))


# ------------------------------------------------------------ CSV round trip

def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` to headed CSV and read it back with its own schema."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema, multiline=True)


def csv_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "opportunities")
    return csv_round_trip(spark, raw, job_dir(spark, source_dir, "csv_round_trip"))


# ------------------------------------------------------------ stored tables

def reporting_database(work: str) -> str:
    """Name of the database for the tables stored under `work`; every folder has
    its own, so runs over different inputs don't replace each other's tables."""
    return f"crm_reporting_{hashlib.sha1(work.rstrip('/').encode('utf-8')).hexdigest()[:12]}"


def write_reporting_tables(raw: Mapping[str, DataFrame], work: str) -> None:
    """Write the cleaned tables, the current snapshot and both quality reports
    from the raw tables by name, each once, replacing earlier ones. The six that
    reports read go to `work`/tables."""
    places = {name: f"{work}/tables/{name}" for name in STORED_TABLES}
    clean = {name: write_table(clean(raw[name]), f"{work}/cleaned_opportunities" if name == "opportunities"
                               else places[name]) for name, clean in CLEANERS.items()}
    write_table(current_snapshot(clean["opportunities"]), places["opportunities"])
    flagged = {
        # Written once for the summary and the detail, which read only ids and flags.
        "opportunities": write_table(quality_rules.flag_opportunities(
            clean["opportunities"], clean["accounts"], clean["products"], clean["sales_teams"])
            .select("opportunity_id", *quality_rules.FLAG_COLUMNS), f"{work}/flagged_opportunities"),
        "accounts": quality_rules.flag_accounts(clean["accounts"]),
        "products": quality_rules.flag_products(clean["products"]),
        "sales_teams": quality_rules.flag_sales_teams(clean["sales_teams"]),
    }
    write_table(quality_rules.quality_summary(flagged).orderBy("position").coalesce(1),
                places["data_quality_summary"])
    write_table(quality_rules.quality_detail(flagged), places["data_quality_detail"])


def load_reporting_tables(spark: SparkSession, work: str) -> DataFrame:
    """Name the six reporting tables written under `work` in its database,
    replacing older definitions, and report the rows of each."""
    database = reporting_database(work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name in STORED_TABLES:
        path = f"{work}/tables/{name}"
        # The table is only a name for the files, so dropping it keeps them.
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        stored = spark.catalog.createTable(f"{database}.{name}", path, "parquet", spark.read.parquet(path).schema)
        rows.append((name, stored.count()))  # from the file footers, without a scan
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in CLEANERS}


def load_reporting_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work = job_dir(spark, source_dir, "reporting")
    write_reporting_tables(_raw_tables(spark, source_dir), work)
    return load_reporting_tables(spark, work)


# ------------------------------------------------------------ views

def publish_reporting_views(spark: SparkSession, work: str, store_enriched: bool = False) -> DataFrame:
    """Define the five reporting views over the tables stored under `work`,
    replacing older definitions, and list them in name order. With
    `store_enriched` the enriched opportunities are written too, and the views
    read them instead of joining again each time."""
    t = {n: spark.table(f"{reporting_database(work)}.{n}") for n in STORED_TABLES}
    enriched = reports.enrich(t["opportunities"], t["accounts"], t["products"], t["sales_teams"])
    if store_enriched:
        enriched = write_table(enriched, f"{work}/enriched_opportunities")
    enriched.createOrReplaceTempView("vw_sales_pipeline_enriched")
    base = spark.table("vw_sales_pipeline_enriched")
    reports.executive_summary(base).createOrReplaceTempView("vw_executive_summary")
    reports.sales_performance(base).createOrReplaceTempView("vw_sales_performance")
    reports.product_performance(base).createOrReplaceTempView("vw_product_performance")
    (t["data_quality_summary"]
     .select("rule_id", "rule_name", "table_name", "severity", "status", "failed_count",
             "recommended_action")
     .createOrReplaceTempView("vw_data_quality_summary"))
    rows = [(v, i + 1) for i, v in enumerate(sorted(VIEWS))]
    return spark.createDataFrame(rows, "view_name string, position int")


def publish_reporting_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    load_reporting_tables_job(spark, source_dir)
    return publish_reporting_views(spark, job_dir(spark, source_dir, "reporting"))


# ------------------------------------------------------------ exports

def missing_views(spark: SparkSession, views=VIEWS) -> list[str]:
    return sorted(v for v in views if not spark.catalog.tableExists(v))


def export_reporting_views(spark: SparkSession, export_dir: str, views=VIEWS) -> DataFrame:
    """Export every view in full to its own CSV folder. Fails before writing
    anything if a view is missing, naming all missing views."""
    missing = missing_views(spark, views)
    if missing:
        raise MissingInputError("missing reporting views: " + ", ".join(missing))
    small = {"vw_executive_summary", "vw_data_quality_summary"}
    rows = []
    for v in sorted(views):
        df = spark.table(v)
        if v in EXPORT_ORDER:
            df = df.orderBy(*EXPORT_ORDER[v])
        rows.append((v, write_csv(df, f"{export_dir}/{v}", single_file=v in small)))
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def export_reporting_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    load_reporting_tables_job(spark, source_dir)
    publish_reporting_views(spark, job_dir(spark, source_dir, "reporting"), store_enriched=True)
    return export_reporting_views(spark, job_dir(spark, source_dir, "exports"))


# ------------------------------------------------------------ end to end

def _reports(spark: SparkSession, raw: Mapping[str, DataFrame], work: str) -> DataFrame:
    write_reporting_tables(raw, work)
    load_reporting_tables(spark, work)
    publish_reporting_views(spark, work, store_enriched=True)
    exported = export_reporting_views(spark, f"{work}/exports")
    return exported.select(F.col("view_name").alias("report_name"), "row_count")


def raw_to_reports(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Raw exports to stored tables, quality reports and five CSV reports."""
    require_inputs(spark, default_manifest(source_dir, RAW_TABLES))
    return _reports(spark, _raw_tables(spark, source_dir), work)


def raw_to_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_to_reports(spark, source_dir, job_dir(spark, source_dir, "raw_to_reports"))


def csv_to_reports(spark: SparkSession, csv_dir: str, work: str,
                   extracted_at: dt.datetime | None = None,
                   file_names: Mapping[str, str] | None = None) -> DataFrame:
    """The same from a folder of raw CSV exports, which are cleaned as they are
    read. Fails first if one of the five is absent. Returns the exported agent
    report, read back line by line: position (from 1) and its columns."""
    raw = read_csv_exports(spark, csv_dir, extracted_at, file_names)
    _reports(spark, raw, work)
    return read_lines(spark, f"{work}/exports/vw_sales_performance", spark.table("vw_sales_performance").schema)
