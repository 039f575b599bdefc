"""Raw CRM exports delivered as headed CSV files.

CSV exports carry every value as text, headers that may be padded or
capitalised, doubled quotes inside quoted fields and CRLF or LF line ends.
``read_export_csv`` reads one export, a file or a folder of part files, into the
declared raw schema, ``read_csv_exports`` a whole delivery, and
``stage_csv_exports`` turns a delivery into the Parquet source folder that every
job reads. A fact export without export timestamps is treated as one export
taken at a given instant.

A quoted value may hold line breaks, so a file can only be read from its start:
one task reads each file, and large exports should come as several.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.text import normalize_headers
from dealbook.sources.tables import RAW_TABLES, MissingInputError, as_declared, table_path

# Header spellings of the CSV exports that differ from the declared column
# names, per table, after header normalisation.
HEADER_ALIASES = {
    "data_dictionary": {"table": "table_name", "field": "field_name"},
}

# File name of each table in a CSV export folder.
CSV_FILE_NAMES = {
    "opportunities": "sales_pipeline.csv",
    "accounts": "accounts.csv",
    "sales_teams": "sales_teams.csv",
    "products": "products.csv",
    "data_dictionary": "data_dictionary.csv",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def _line_end(spark: SparkSession, path: str) -> str:
    """How the lines of an export end, told by its header. A reader that is not
    told changes the line breaks inside values."""
    header = spark.read.option("lineSep", "\n").text(path).first()
    return "\r\n" if header and header[0].endswith("\r") else "\n"


def read_export_csv(spark: SparkSession, path: str, name: str,
                    extracted_at: dt.datetime | None = None) -> DataFrame:
    """One CSV export as the declared raw table `name`: headers normalised and
    mapped, every business column text, missing columns NULL. Commas, quotes and
    line breaks inside quoted values are kept. For the fact table, absent export
    timestamps are filled with `extracted_at` (required then)."""
    stored = spark.read.options(**CSV_READ_OPTIONS).option("lineSep", _line_end(spark, path)).csv(path)
    df = as_declared(stored, name, HEADER_ALIASES.get(name))
    if name != "opportunities":
        return df
    given = normalize_headers(stored.columns)
    for column in ("extracted_at", "ingested_at"):
        if column not in given:
            if extracted_at is None:
                raise ValueError(f"{path} has no {column}; pass the export's extracted_at")
            df = df.withColumn(column, F.lit(extracted_at).cast("timestamp"))
    return df


def read_csv_exports(spark: SparkSession, csv_dir: str, extracted_at: dt.datetime | None = None,
                     file_names: Mapping[str, str] | None = None, partial: bool = False) -> dict[str, DataFrame]:
    """The raw tables of a CSV export folder by name. Absent files are left out
    when `partial`; else one error names them all."""
    files = {**CSV_FILE_NAMES, **(file_names or {})}
    found, missing = {}, []
    for name in RAW_TABLES:
        try:
            found[name] = read_export_csv(spark, f"{csv_dir.rstrip('/')}/{files[name]}", name, extracted_at)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(files[name])
    if missing and not partial:
        raise MissingInputError("missing CSV exports: " + ", ".join(sorted(missing)))
    return found


def stage_csv_exports(spark: SparkSession, csv_dir: str, source_dir: str,
                      extracted_at: dt.datetime | None = None,
                      file_names: Mapping[str, str] | None = None) -> list[str]:
    """Write every table found in a CSV export folder to `source_dir` as
    Parquet, replacing earlier copies; returns the names staged."""
    found = read_csv_exports(spark, csv_dir, extracted_at, file_names, partial=True)
    for name, df in found.items():
        df.write.mode("overwrite").parquet(table_path(source_dir, name))
    return list(found)
