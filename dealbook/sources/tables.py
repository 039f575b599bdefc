"""Declared schemas and readers for the raw CRM exports and the input manifest.

Every raw business column is text as delivered; the fact table also carries
two stored timestamps. Reading with a declared schema means no inference pass
over the data and a stable schema whatever the files hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealbook.functions.text import normalize_headers

RAW_TABLES = ("opportunities", "accounts", "sales_teams", "products", "data_dictionary")
DIMENSIONS = ("accounts", "sales_teams", "products")


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


RAW_SCHEMAS: dict[str, T.StructType] = {
    "opportunities": T.StructType(
        _text("opportunity_id", "sales_agent", "product", "account", "deal_stage",
              "engage_date", "close_date", "close_value")
        + [T.StructField("extracted_at", T.TimestampType(), True),
           T.StructField("ingested_at", T.TimestampType(), True)]
    ),
    "accounts": T.StructType(
        _text("account", "sector", "year_established", "revenue", "employees",
              "office_location", "subsidiary_of")
    ),
    "sales_teams": T.StructType(_text("sales_agent", "manager", "regional_office")),
    "products": T.StructType(_text("product", "series", "sales_price")),
    "data_dictionary": T.StructType(_text("table_name", "field_name", "description")),
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a stored table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def default_manifest(source_dir: str, names: Iterable[str] = RAW_TABLES) -> dict[str, str]:
    """Manifest of table name to stored location for the raw tables."""
    return {n: table_path(source_dir, n) for n in names}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table under its declared column names and types."""
    return as_declared(read_stored(spark, source_dir, name), name)


def as_declared(df: DataFrame, name: str, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """A stored or streamed table under the declared column names and types of
    `name`. A header counts as the declared name it normalises to (` Account ` is
    account), or that its alias gives; a declared column that no header names is
    NULL. Two headers for one name are an error."""
    df = df.toDF(*normalize_headers(df.columns, aliases))
    return df.select([(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in RAW_SCHEMAS[name].fields])


def read_stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table with the schema stored in its files (headers as stored)."""
    return spark.read.parquet(table_path(source_dir, name))


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def missing_inputs(spark: SparkSession, manifest: Mapping[str, str]) -> list[str]:
    """Names of manifest entries whose location holds no readable table,
    in ascending order."""
    return sorted(n for n, p in manifest.items() if not _readable(spark, p))


class MissingInputError(RuntimeError):
    """Raised when required input tables or views are absent."""


def require_inputs(spark: SparkSession, manifest: Mapping[str, str]) -> None:
    """Fail with one error naming every absent table, before any other work."""
    missing = missing_inputs(spark, manifest)
    if missing:
        raise MissingInputError("missing input tables: " + ", ".join(missing))

