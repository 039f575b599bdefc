"""Column expressions: stripping, null tokens, title case, strict parsing and
exact rounding, on small rows built here (odd values included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dealbook.functions.dates import hours_between, utc_date
from dealbook.functions.numeric import money_round, money_sum, ratio_half_up
from dealbook.functions.parse import parse_date, parse_double, parse_long_strict, parse_whole_long
from dealbook.functions.text import clean_text, fold_name, strip_ws, title_case


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_white_space(spark):
    got = one_col(spark, ["\t a  ", "　b c ", "  ", None, "x\ny\n"], strip_ws)
    assert got == ["a", "b c", "", None, "x\ny"]


def test_null_tokens_become_null(spark):
    values = ["NA", " null ", "", "   ", "N/A", "#N/A N/A", "-1.#QNAN", "none", "Na N", "value"]
    got = one_col(spark, values, clean_text)
    assert got == [None, None, None, None, None, None, None, "none", "Na N", "value"]


def test_title_case_starts_words_after_non_letters(spark):
    got = one_col(spark, ["wON", "closed-won", "LOST", "pROSPECTING", "a1b", None], title_case)
    assert got == ["Won", "Closed-Won", "Lost", "Prospecting", "A1B", None]


def test_parse_double_accepts_plain_decimals_only(spark):
    values = ["1e3", "1,000", "12d", "4821.0", "-300", ".5", "5.", "NaN", "inf", "1.2E3", "", "1 000"]
    got = one_col(spark, values, parse_double)
    assert got == [1000.0, None, None, 4821.0, -300.0, 0.5, 5.0, None, None, 1200.0, None, None]


def test_parse_whole_long(spark):
    values = ["1996.0", "1996.5", "unknown", "2822.0", "12", "-7", "99999999999999999999", "1e3"]
    got = one_col(spark, values, parse_whole_long)
    assert got == [1996, None, None, 2822, 12, -7, None, 1000]


def test_parse_long_strict(spark):
    values = ["12", "+5", "-0", "1.0", " 3", "9223372036854775807", "9223372036854775808"]
    got = one_col(spark, values, parse_long_strict)
    assert got == [12, 5, 0, None, None, 9223372036854775807, None]


def test_parse_date_exact_form_and_real_days(spark):
    values = ["2017-3-1", "2017-02-30", "2017", "01/02/2024", "2024-02-29", "2024-1-05 10:00", "TBD"]
    got = one_col(spark, values, parse_date)
    assert got == [dt.date(2017, 3, 1), None, None, None, dt.date(2024, 2, 29), None, None]


def test_ratio_half_up_matches_integer_rounding(spark):
    pairs = [(107, 160), (0, 5), (1, 3), (2, 3), (5, 0), (1, 8), (-1, 8), (0, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 4)).collect()]
    assert got == [0.6688, 0.0, 0.3333, 0.6667, None, 0.125, -0.125, None]
    got2 = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert got2 == [0.67, 0.0, 0.33, 0.67, None, 0.13, -0.13, None]


def test_money_sum_is_exact_and_partition_independent(spark):
    values = [0.1] * 10 + [0.005, 1234.565]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    one = df.repartition(1).agg(money_round(money_sum(F.col("v")))).first()[0]
    many = df.repartition(16).agg(money_round(money_sum(F.col("v")))).first()[0]
    assert one == many == float(round(Decimal("1.0") + Decimal("0.005") + Decimal("1234.565"), 2))


def test_fold_name(spark):
    got = one_col(spark, ["Arcus  Lite", "ArcusLite", "arcus-lite", "Ölberg AG"], fold_name)
    assert got == ["arcuslite", "arcuslite", "arcuslite", "ölbergag"]


def test_utc_date_and_hours_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc),
                                 dt.datetime(2025, 1, 3, 0, 30, 0, 1, tzinfo=dt.timezone.utc))],
                               "a timestamp, b timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_date(F.col("a")), hours_between(F.col("a"), F.col("b"))).first()
            assert row[0] == dt.date(2025, 1, 1)
            assert abs(row[1] - (25 + 1 / 3_600_000_000)) < 1e-12
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
