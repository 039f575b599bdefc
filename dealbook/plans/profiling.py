"""Profiles and conformance checks of the raw and cleaned CRM tables.

These jobs describe the data rather than change it: table shapes, missing
values, repeated rows, the narrowest type each raw column allows, which text
tokens stand for missing values, whether the tables match their data
dictionary, and how much cleaning changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealbook.functions.dates import hours_between, utc_date
from dealbook.functions.parse import ISO_DATE_PATTERN, parse_date, parse_double, parse_long_strict
from dealbook.functions.text import is_null_token, normalize_header, strip_ws
from dealbook.operators.profile import distinct_values, profile_tables
from dealbook.plans.cleaning import (
    CLEAN_COLUMNS,
    CLEAN_OPPORTUNITIES_SQL,
    SQL_NULL_TOKENS,
    TEXT_COLUMNS,
    cleaned,
    cleaning_expressions,
    normalize_columns,
    sql_stripped,
)
from dealbook.plans.snapshot import CURRENT_OPPORTUNITIES_SQL, current
from dealbook.sources.tables import RAW_SCHEMAS, RAW_TABLES, read_raw, read_stored

CLEANED_TABLES = ("opportunities", "accounts", "sales_teams", "products")


def profile_raw_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, NULLs and repeated rows of the five raw tables as stored."""
    return profile_tables({n: read_stored(spark, source_dir, n) for n in RAW_TABLES})


def profile_cleaned_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, NULLs and repeated rows of the four cleaned tables."""
    return profile_tables({n: cleaned(spark, source_dir, n) for n in CLEANED_TABLES})


# ------------------------------------------------------------ type inference

def infer_column_types(name: str, df: DataFrame) -> DataFrame:
    """The narrowest of BIGINT, DOUBLE, DATE, STRING that every non-NULL value
    of each text column passes, from one aggregate; other columns report
    their stored type."""
    aggs, entries = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(c).alias(f"_n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs += [
                F.count_if(c.isNotNull() & parse_long_strict(c).isNull()).alias(f"_nb{i}"),
                F.count_if(c.isNotNull() & parse_double(c).isNull()).alias(f"_nd{i}"),
                F.count_if(c.isNotNull() & parse_date(c, ISO_DATE_PATTERN).isNull()).alias(f"_nt{i}"),
            ]
            n = F.col(f"_n{i}")
            inferred = (F.when(n == 0, "STRING")
                        .when(F.col(f"_nb{i}") == 0, "BIGINT")
                        .when(F.col(f"_nd{i}") == 0, "DOUBLE")
                        .when(F.col(f"_nt{i}") == 0, "DATE")
                        .otherwise("STRING"))
        else:
            inferred = F.lit(field.dataType.simpleString().upper())
        entries.append(F.struct(F.lit(field.name).alias("column_name"),
                                inferred.alias("inferred_type"),
                                F.col(f"_n{i}").cast("bigint").alias("non_null_values")))
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))


def inferred_column_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for n in RAW_TABLES:
        part = infer_column_types(n, read_stored(spark, source_dir, n))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ null tokens

def null_token_usage(name: str, df: DataFrame) -> DataFrame:
    """Occurrences of each null token (stripped value) per text column."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    entries = []
    for c in text_cols:
        s = strip_ws(F.col(f"`{c}`"))
        entries.append(F.when(F.col(f"`{c}`").isNotNull() & is_null_token(s),
                              F.struct(F.lit(c).alias("column_name"), s.alias("token"))))
    tokens = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (df.select(F.inline(tokens))
              .groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("occurrences"))
              .select(F.lit(name).alias("table_name"), "column_name", "token", "occurrences"))


def null_token_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for n in CLEANED_TABLES:
        part = null_token_usage(n, read_raw(spark, source_dir, n))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ conformance

def schema_conformance(spark: SparkSession, source_dir: str, dictionary: DataFrame) -> DataFrame:
    """Documented fields against stored columns, for every documented table."""
    documented = (dictionary
                  .select(strip_ws(F.col("table_name")).alias("table_name"),
                          strip_ws(F.col("field_name")).alias("field_name"))
                  .where(F.col("table_name").isNotNull() & F.col("field_name").isNotNull())
                  .distinct()
                  .withColumn("in_dictionary", F.lit(True)))
    # The names of documented tables are metadata (one per table), so they are
    # read to the driver to look up each table's stored header.
    names = sorted(r["table_name"] for r in documented.select("table_name").distinct().collect())
    stored_rows = []
    for n in names:
        try:
            header = read_stored(spark, source_dir, n).columns
        except Exception:
            header = []
        stored_rows += [(n, normalize_header(c)) for c in header]
    stored = spark.createDataFrame(stored_rows, "table_name string, field_name string").distinct() \
        .withColumn("in_table", F.lit(True))
    joined = documented.join(stored, ["table_name", "field_name"], "full_outer")
    return joined.select(
        "table_name", "field_name",
        F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary"),
        F.coalesce("in_table", F.lit(False)).alias("in_table"),
        (F.coalesce("in_dictionary", F.lit(False)) & F.coalesce("in_table", F.lit(False))).alias("conforms"))


def schema_conformance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return schema_conformance(spark, source_dir, read_raw(spark, source_dir, "data_dictionary"))


# ------------------------------------------------------------ cleaning changes

def cleaning_change_counts(name: str, raw: DataFrame) -> DataFrame:
    """Per column: values cleaning turned into NULL, and (for columns that
    stay text) values it changed, from one projection and one aggregate."""
    df = normalize_columns(raw)
    exprs = cleaning_expressions(name)
    aggs, entries = [], []
    for i, c in enumerate(CLEAN_COLUMNS[name]):
        raw_c, clean_c = F.col(c), exprs[c]
        is_ts = isinstance(df.schema[c].dataType, T.TimestampType)
        if is_ts:
            nulled, changed = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        else:
            aggs.append(F.count_if(raw_c.isNotNull() & clean_c.isNull()).alias(f"_z{i}"))
            nulled = F.col(f"_z{i}")
            if c in TEXT_COLUMNS[name]:
                aggs.append(F.count_if(~raw_c.eqNullSafe(clean_c)).alias(f"_c{i}"))
                changed = F.col(f"_c{i}")
            else:
                changed = F.lit(None).cast("bigint")
        entries.append(F.struct(F.lit(c).alias("column_name"),
                                nulled.cast("bigint").alias("nulled_rows"),
                                changed.cast("bigint").alias("changed_rows")))
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))


def cleaning_change_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for n in CLEANED_TABLES:
        part = cleaning_change_counts(n, read_raw(spark, source_dir, n))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ value checks

def deal_stage_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned deal stages in byte order with row counts."""
    return distinct_values(cleaned(spark, source_dir, "opportunities"), "deal_stage") \
        .select("position", "deal_stage", "row_count")


def missing_close_by_stage(opps: DataFrame) -> DataFrame:
    return (opps.where(F.col("deal_stage").isNotNull())
                .groupBy("deal_stage")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_if(F.col("close_date").isNull()).alias("missing_close_date"),
                     F.count_if(F.col("close_value").isNull()).alias("missing_close_value")))


def missing_close_by_stage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing close dates and values per deal stage."""
    return missing_close_by_stage(cleaned(spark, source_dir, "opportunities"))


def preview_rows(snapshot: DataFrame, n: int = 5) -> DataFrame:
    """The first n current opportunities in key order, with their position."""
    from pyspark.sql import Window
    top = snapshot.orderBy("opportunity_id").limit(n)
    w = Window.orderBy("opportunity_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), *snapshot.columns)


def preview_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview_rows(current(spark, source_dir))


def late_row_report(raw_opps: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, rows landing over 24 hours after export,
    and the longest delay in hours."""
    delay = hours_between(F.col("extracted_at"), F.col("ingested_at"))
    return (raw_opps.groupBy(utc_date(F.col("ingested_at")).alias("ingest_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > 24).alias("late_rows"),
                 F.max(delay).alias("max_delay_hours")))


def late_row_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_row_report(read_raw(spark, source_dir, "opportunities"))



# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements over the raw tables registered under their
# own names, for tests.

DEAL_STAGE_VALUES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY deal_stage) AS INTEGER) AS position, deal_stage,
       CAST(row_count AS BIGINT) AS row_count
FROM (SELECT deal_stage, COUNT(*) AS row_count FROM ({CLEAN_OPPORTUNITIES_SQL}) AS o
      WHERE deal_stage IS NOT NULL GROUP BY deal_stage) AS s
"""

MISSING_CLOSE_BY_STAGE_SQL = f"""
SELECT deal_stage, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE close_date IS NULL) AS BIGINT) AS missing_close_date,
       CAST(COUNT(*) FILTER (WHERE close_value IS NULL) AS BIGINT) AS missing_close_value
FROM ({CLEAN_OPPORTUNITIES_SQL}) AS o WHERE deal_stage IS NOT NULL GROUP BY deal_stage
"""

LATE_ROW_REPORT_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(extracted_at) > 86400000000) AS BIGINT)
           AS late_rows,
       MAX((epoch_us(ingested_at) - epoch_us(extracted_at)) / 3600000000.0) AS max_delay_hours
FROM opportunities GROUP BY 1
"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY opportunity_id) AS INTEGER) AS position, *
FROM ({CURRENT_OPPORTUNITIES_SQL}) AS c ORDER BY opportunity_id LIMIT 5
"""


def _sql_tokens(table: str, column: str) -> str:
    value = sql_stripped(column)
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {value} AS token, COUNT(*) AS occurrences "
            f"FROM {table} WHERE {value} IN ('', {SQL_NULL_TOKENS}) GROUP BY 3")


NULL_TOKEN_USAGE_SQL = "\nUNION ALL ".join(
    _sql_tokens(table, field.name) for table in ("opportunities", "accounts", "sales_teams", "products")
    for field in RAW_SCHEMAS[table] if field.dataType.simpleString() == "string")
