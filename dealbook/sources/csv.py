"""Headed CSV import and export with lossless round trips.

Values holding a comma, quote or line break are enclosed in double quotes
with inner quotes doubled; outer spaces are written as they are; NULL is an
empty field (so an empty string also reads back as NULL); timestamps carry
microseconds and their UTC offset, so they read back as the same instant in
any session time zone. Reading always uses a declared schema.

Each export is a folder of part files, one or more per task and none with more
than ``ROWS_PER_FILE`` rows, so writing and reading stay parallel. Reading uses multi-line parsing only when values may hold
line breaks (it stops Spark from splitting a file between tasks, but the
export's many part files keep the read parallel).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"
ROWS_PER_FILE = 500_000

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": DATE_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write `df` as headed CSV, replacing earlier output, and return the
    number of data rows written, counted from the files themselves.
    `single_file` coalesces to one part file, for small reports only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return read_csv(df.sparkSession, path, df.schema).count()


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             multiline: bool = True) -> DataFrame:
    """Read headed CSV with a declared schema."""
    return (spark.read.schema(schema).options(**READ_OPTIONS)
            .option("multiLine", "true" if multiline else "false").csv(path))


def read_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV in the order it was written: `position` numbers the data
    lines from 1, part file after part file. Lines are counted within each file;
    only one row per file is added up over all of them."""
    lines = read_csv(spark, path, schema).select(
        F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_line"), "*")
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("_file").count().select(
        "_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_file").orderBy("_line"))
    return lines.withColumn("_rank", rank).join(starts, "_file").select(
        (F.col("_start") + F.col("_rank")).cast("int").alias("position"), *schema.names)
