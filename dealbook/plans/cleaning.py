"""Cleaning of the raw CRM exports.

Each cleaner is one projection over its table (no shuffle, no row dropped or
merged): headers are normalised, every text value is stripped of outer
Unicode white space, null tokens become NULL, known misspellings are fixed and
typed columns are parsed strictly. The cleaners accept their own output too
(typed columns are re-read through their text form), so cleaning twice gives
the same rows as cleaning once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.parse import parse_date, parse_double, parse_whole_long
from dealbook.functions.text import clean_text, normalize_headers, title_case
from dealbook.sources.store import job_dir, write_table
from dealbook.sources.tables import read_raw

# Whole-value, case-sensitive spelling corrections per table and column.
CORRECTIONS = {
    "opportunities": {"product": {"GTXPro": "GTX Pro"}},
    "accounts": {
        "sector": {"technolgy": "technology"},
        "office_location": {"Philipines": "Philippines"},
    },
}

CLEAN_COLUMNS = {
    "opportunities": ["opportunity_id", "sales_agent", "product", "account", "deal_stage",
                      "engage_date", "close_date", "close_value", "extracted_at", "ingested_at"],
    "accounts": ["account", "sector", "year_established", "revenue", "employees",
                 "office_location", "subsidiary_of"],
    "products": ["product", "series", "sales_price"],
    "sales_teams": ["sales_agent", "manager", "regional_office"],
}

# Columns that keep their text type after cleaning.
TEXT_COLUMNS = {
    "opportunities": ["opportunity_id", "sales_agent", "product", "account", "deal_stage"],
    "accounts": ["account", "sector", "office_location", "subsidiary_of"],
    "products": ["product", "series"],
    "sales_teams": ["sales_agent", "manager", "regional_office"],
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lower-case headers, each space becoming '_'."""
    return df.toDF(*normalize_headers(df.columns))


def _text(c: str) -> Column:
    return clean_text(F.col(c).cast("string"))


def _corrected(table: str, c: str, value: Column) -> Column:
    fixes = CORRECTIONS.get(table, {}).get(c)
    if not fixes:
        return value
    out = value
    for wrong, right in fixes.items():
        out = F.when(value == F.lit(wrong), F.lit(right)).otherwise(out)
    return out


def _text_columns(table: str) -> dict[str, Column]:
    return {c: _corrected(table, c, _text(c)) for c in TEXT_COLUMNS[table]}


def cleaning_expressions(table: str) -> dict[str, Column]:
    """Cleaned value of every output column of `table`, as expressions over
    the raw columns (headers already normalised)."""
    cols = _text_columns(table)
    if table == "opportunities":
        cols["deal_stage"] = title_case(cols["deal_stage"])
        cols["engage_date"] = parse_date(_text("engage_date"))
        cols["close_date"] = parse_date(_text("close_date"))
        cols["close_value"] = parse_double(_text("close_value"))
        cols["extracted_at"] = F.col("extracted_at").cast("timestamp")
        cols["ingested_at"] = F.col("ingested_at").cast("timestamp")
    elif table == "accounts":
        cols["year_established"] = parse_whole_long(_text("year_established"))
        cols["revenue"] = parse_double(_text("revenue"))
        cols["employees"] = parse_whole_long(_text("employees"))
    elif table == "products":
        cols["sales_price"] = parse_double(_text("sales_price"))
    return {c: cols[c] for c in CLEAN_COLUMNS[table]}


def clean_table(table: str, raw: DataFrame) -> DataFrame:
    """One projection from a raw table to its cleaned form; cleaned rows stay
    as they are."""
    exprs = cleaning_expressions(table)
    if raw.columns == list(exprs) and dict(raw.dtypes).get("close_date") == "date":
        return raw  # a raw export has text there, so these rows are cleaned already
    return normalize_columns(raw).select([e.alias(c) for c, e in exprs.items()])


def clean_opportunities(raw: DataFrame) -> DataFrame:
    """Trimmed, typed, standardised opportunity rows, one per raw row."""
    return clean_table("opportunities", raw)


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Account dimension with two spelling fixes and numeric typing."""
    return clean_table("accounts", raw)


def clean_products(raw: DataFrame) -> DataFrame:
    """Product dimension with a typed list price."""
    return clean_table("products", raw)


def clean_sales_teams(raw: DataFrame) -> DataFrame:
    """Sales team dimension: text stripped, null tokens turned into NULL."""
    return clean_table("sales_teams", raw)


CLEANERS = {
    "opportunities": clean_opportunities,
    "accounts": clean_accounts,
    "products": clean_products,
    "sales_teams": clean_sales_teams,
}


def cleaned(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily cleaned form of one raw table."""
    return CLEANERS[name](read_raw(spark, source_dir, name))


def write_cleaned(spark: SparkSession, source_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Clean one table and store it, replacing any earlier version."""
    path = out_dir or job_dir(spark, source_dir, f"cleaned/{name}")
    return write_table(cleaned(spark, source_dir, name), path)


def clean_opportunities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the opportunity exports and store the cleaned table."""
    return write_cleaned(spark, source_dir, "opportunities")


def clean_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the account dimension and store it."""
    return write_cleaned(spark, source_dir, "accounts")


def clean_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the product dimension and store it."""
    return write_cleaned(spark, source_dir, "products")


def clean_sales_teams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the sales team dimension and store it."""
    return write_cleaned(spark, source_dir, "sales_teams")


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the cleaning rules, over the raw tables
# registered as views under their own names. Tests compare the cleaners with
# them.

_SQL_WS = (r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
SQL_NULL_TOKENS = ", ".join("'" + t + "'" for t in (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"))
_SQL_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_stripped(col: str) -> str:
    return f"regexp_replace(CAST({col} AS VARCHAR), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_text(col: str) -> str:
    s = sql_stripped(col)
    return f"(CASE WHEN {s} = '' OR {s} IN ({SQL_NULL_TOKENS}) THEN NULL ELSE {s} END)"


def _sql_double(col: str) -> str:
    s = _sql_text(col)
    return (f"(CASE WHEN regexp_full_match({s}, '{_SQL_DECIMAL}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _sql_whole(col: str) -> str:
    s = _sql_text(col)
    d = f"TRY_CAST({s} AS DECIMAL(38,18))"
    return (f"(CASE WHEN regexp_full_match({s}, '{_SQL_DECIMAL}') AND {d} = floor({d}) "
            f"THEN TRY_CAST({d} AS BIGINT) END)")


def _sql_date(col: str) -> str:
    s = _sql_text(col)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)")


def _sql_title(expr: str) -> str:
    return (f"array_to_string(list_transform(range(1, length({expr}) + 1), lambda i: "
            f"CASE WHEN i = 1 OR NOT regexp_matches(substring({expr}, i - 1, 1), '\\p{{L}}') "
            f"THEN upper(substring({expr}, i, 1)) ELSE lower(substring({expr}, i, 1)) END), '')")


def _sql_fix(expr: str, fixes: dict[str, str]) -> str:
    out = expr
    for wrong, right in fixes.items():
        out = f"(CASE WHEN {expr} = '{wrong}' THEN '{right}' ELSE {out} END)"
    return out


CLEAN_OPPORTUNITIES_SQL = f"""
SELECT {_sql_text('opportunity_id')} AS opportunity_id,
       {_sql_text('sales_agent')} AS sales_agent,
       {_sql_fix(_sql_text('product'), {'GTXPro': 'GTX Pro'})} AS product,
       {_sql_text('account')} AS account,
       {_sql_title(_sql_text('deal_stage'))} AS deal_stage,
       {_sql_date('engage_date')} AS engage_date,
       {_sql_date('close_date')} AS close_date,
       {_sql_double('close_value')} AS close_value,
       extracted_at, ingested_at
FROM opportunities
"""

CLEAN_ACCOUNTS_SQL = f"""
SELECT {_sql_text('account')} AS account,
       {_sql_fix(_sql_text('sector'), {'technolgy': 'technology'})} AS sector,
       {_sql_whole('year_established')} AS year_established,
       {_sql_double('revenue')} AS revenue,
       {_sql_whole('employees')} AS employees,
       {_sql_fix(_sql_text('office_location'), {'Philipines': 'Philippines'})} AS office_location,
       {_sql_text('subsidiary_of')} AS subsidiary_of
FROM accounts
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT {_sql_text('product')} AS product, {_sql_text('series')} AS series,
       {_sql_double('sales_price')} AS sales_price
FROM products
"""

CLEAN_SALES_TEAMS_SQL = f"""
SELECT {_sql_text('sales_agent')} AS sales_agent, {_sql_text('manager')} AS manager,
       {_sql_text('regional_office')} AS regional_office
FROM sales_teams
"""
