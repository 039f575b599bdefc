"""Sources and sinks: input checks, lossless CSV round trips, stored tables,
views, exports and the end-to-end job."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from conftest import as_multiset

from dealbook.functions.text import ColumnCollisionError
from dealbook.plans import reporting, reports, snapshot
from dealbook.sources.csv import read_csv, read_lines, write_csv
from dealbook.sources.exports import CSV_FILE_NAMES
from dealbook.sources.tables import RAW_SCHEMAS, MissingInputError, default_manifest, read_raw

UTC = dt.timezone.utc


def test_check_inputs_names_every_missing_table(spark, sf001, tmp_path):
    manifest = default_manifest(sf001)
    manifest["ghost"] = str(tmp_path / "ghost.parquet")
    manifest["another"] = str(tmp_path / "another.parquet")
    rows = {r.table_name: (r.present, r.row_count)
            for r in reporting.check_inputs_present(spark, manifest).collect()}
    assert rows["ghost"] == (False, None) and rows["another"] == (False, None)
    assert rows["opportunities"][0] and rows["opportunities"][1] > 0
    with pytest.raises(MissingInputError, match="another, ghost"):
        reporting.check_inputs_present(spark, manifest, strict=True)


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    # Made-up export rows for the test, with quoting, padding and line breaks.
    t = dt.datetime(2025, 5, 6, 7, 8, 9, 123456, tzinfo=UTC)
    rows = [
        ('the "Q" y, z', "  padded  ", "\ttab\t", "x ", "line\nbreak", "", None, "1,250", t, t),
        ("plain", "a", "b", "c", "Won", "2025-1-1", "2025-01-02", "12d", t, t),
        ("quote\"only", "\r\nx", ",", '"', "  ", " ", "N/A", "NaN", t, None),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["opportunities"])
    back = reporting.csv_round_trip(spark, df, str(tmp_path / "csv"))
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert as_multiset(back.collect()) == as_multiset(expected)


def test_csv_writer_counts_rows(spark, tmp_path):
    df = spark.range(7).selectExpr("cast(id as string) as v")
    assert write_csv(df, str(tmp_path / "a")) == 7
    assert write_csv(df.limit(0), str(tmp_path / "b")) == 0
    assert read_csv(spark, str(tmp_path / "a"), df.schema).count() == 7


def test_export_fails_before_writing_when_views_are_missing(spark, tmp_path):
    for v in reporting.VIEWS:
        spark.catalog.dropTempView(v)
    spark.range(1).createOrReplaceTempView("vw_executive_summary")
    out = tmp_path / "exports"
    with pytest.raises(MissingInputError) as err:
        reporting.export_reporting_views(spark, str(out))
    assert str(err.value).endswith("vw_data_quality_summary, vw_product_performance, "
                                   "vw_sales_performance, vw_sales_pipeline_enriched")
    assert not out.exists()


def test_raw_to_reports_end_to_end_and_rerun(spark, sf001, tmp_path):
    work = str(tmp_path / "work")
    first = {r.report_name: r.row_count for r in reporting.raw_to_reports(spark, sf001, work).collect()}
    enr = reports.enriched(spark, sf001)
    assert first == {
        "vw_sales_pipeline_enriched": enr.count(),
        "vw_executive_summary": 1,
        "vw_sales_performance": reports.sales_performance(enr).count(),
        "vw_product_performance": reports.product_performance(enr).count(),
        "vw_data_quality_summary": 15,
    }
    stored = spark.table(f"{reporting.reporting_database(work)}.opportunities")
    assert as_multiset(stored.collect()) == as_multiset(snapshot.current(spark, sf001).collect())
    assert dict(stored.dtypes)["engage_date"] == "date"
    export = read_csv(spark, f"{work}/exports/vw_sales_performance",
                      spark.table("vw_sales_performance").schema)
    assert as_multiset(export.collect()) == as_multiset(spark.table("vw_sales_performance").collect())
    second = {r.report_name: r.row_count for r in reporting.raw_to_reports(spark, sf001, work).collect()}
    assert second == first
    parts = os.listdir(f"{work}/exports/vw_executive_summary")
    assert len([p for p in parts if p.endswith(".csv")]) == 1


def test_csv_exports_stage_into_a_source_folder(spark, tmp_path):
    import datetime as dt

    from dealbook.sources.exports import stage_csv_exports

    # Made-up CSV exports for the test: CRLF endings, padded headers, doubled
    # quotes, a dictionary with its own header spelling, no export timestamps.
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "sales_pipeline.csv").write_bytes(
        b"opportunity_id,sales_agent,product,account,deal_stage,engage_date,close_date,close_value\r\n"
        b"X1,Ann Bee,GTXPro,Acme,won,2017-3-1,2017-03-05,1054\r\n"
        b"X2,Ann Bee,GTX Basic,,Engaging,2017-02-30,,\r\n")
    (raw / "accounts.csv").write_bytes(
        b" Account ,sector,year_established,revenue,employees,office_location,subsidiary_of\r\n"
        b"Acme,technolgy,1996,1100.04,2822,Philipines,\r\n")
    (raw / "products.csv").write_bytes(b"product,series,sales_price\r\nGTX Pro,GTX,4821\r\n")
    (raw / "sales_teams.csv").write_bytes(b"sales_agent,manager,regional_office\r\nAnn Bee,Cy Dee,Central\r\n")
    (raw / "data_dictionary.csv").write_bytes(
        b'Table,Field,Description\r\naccounts,account,"the ""company"" name, as typed"\r\n')
    src = str(tmp_path / "src")
    staged = stage_csv_exports(spark, str(raw), src, dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc))
    assert sorted(staged) == sorted(["opportunities", "accounts", "products", "sales_teams", "data_dictionary"])
    ex = reports.executive_summary_job(spark, src).first()
    assert (ex.total_opportunities, ex.won_opportunities, ex.open_opportunities) == (2, 1, 1)
    assert ex.closed_won_revenue == 1054.0 and ex.estimated_open_pipeline_value == 0.0
    desc = spark.read.parquet(f"{src}/data_dictionary.parquet").first()
    assert desc.table_name == "accounts" and desc.description == 'the "company" name, as typed'


def write_exports(folder, tables, line_end="\r\n"):
    """Raw CSV exports as the source system writes them, from made-up rows."""
    for name, rows in tables.items():
        path = folder / CSV_FILE_NAMES[name]
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=line_end).writerows(rows)


# Made-up exports for the tests. Values hold commas, quotes and line breaks.
EXPORTS = {
    "opportunities": [
        (" Opportunity Id ", "Sales Agent", " Product", "Account", "Deal Stage", "Engage Date", "Close Date",
         "Close Value", "Extracted At", "Ingested At"),
        ("X1", "Ann\r\nBee", "GTX, Pro", 'The "A"\nCompany', "won", "2017-03-01", "2017-03-05", "1054.5",
         "2018-01-01T00:00:00.000001Z", "2018-01-02T00:00:00Z"),
        ("X1", "Ann\r\nBee", "GTX, Pro", 'The "A"\nCompany', "Engaging", "2017-03-01", "", "",
         "2018-01-01T00:00:00.000000Z", "2018-01-03T00:00:00Z"),
        ("X2", "Cy, Dee", "GTX, Pro", "\n,\"\r\n,", "Lost", "2017-03-01", "2017-03-11", "0",
         "2018-01-01T00:00:00Z", "2018-01-02T00:00:00Z"),
        ("X3", "", "GTX, Pro", "", "Engaging", "2017-03-01", "", "", "2018-01-01T00:00:00Z", "2018-01-02T00:00:00Z")],
    "accounts": [("account ", "sector", "year_established", "revenue", "employees", "office_location", "subsidiary_of"),
                 ('The "A"\nCompany', "technolgy", "1996", "1100.04", "2822", "Philipines", "")],
    "products": [("product", "series", "sales_price"), ("GTX, Pro", "GTX", "4821")],
    "sales_teams": [("sales_agent", "manager", "regional_office"), ("Ann\r\nBee", "Eve", "Central"), ("Cy, Dee", "Eve", "")],
    "data_dictionary": [("Table", "Field", "Description"), ("accounts", "account", 'the "name",\nas typed')],
}


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_csv_exports_to_reports(spark, tmp_path, line_end):
    write_exports(tmp_path / "raw", EXPORTS, line_end)
    work = str(tmp_path / "work")
    for _ in range(2):  # a second run replaces every output
        got = [tuple(r) for r in reporting.csv_to_reports(spark, str(tmp_path / "raw"), work).orderBy("position").collect()]
        assert got == [(1, None, None, None, 1, 0, 0, 1, 0.0, None, None),
                       (2, "Ann\r\nBee", "Eve", "Central", 1, 1, 0, 0, 1054.5, 1.0, 4.0),
                       (3, "Cy, Dee", "Eve", None, 1, 0, 1, 0, 0.0, 0.0, 10.0)]
    stored = spark.table(f"{reporting.reporting_database(work)}.opportunities")
    assert {(r.opportunity_id, r.account, r.extracted_at.microsecond) for r in stored.collect()} == {
        ("X1", 'The "A"\nCompany', 1), ("X2", '\n,"\r\n,'.strip(), 0), ("X3", None, 0)}
    assert spark.read.parquet(f"{work}/tables/data_quality_summary").count() == 15


def test_csv_exports_name_every_missing_file(spark, tmp_path):
    write_exports(tmp_path / "raw", {k: EXPORTS[k] for k in ("accounts", "products", "data_dictionary")})
    with pytest.raises(MissingInputError, match="sales_pipeline.csv, sales_teams.csv"):
        reporting.csv_to_reports(spark, str(tmp_path / "raw"), str(tmp_path / "work"))
    assert not (tmp_path / "work").exists()


def test_lines_are_numbered_across_part_files(spark, tmp_path):
    df = spark.range(1000).selectExpr("id", "concat('a', char(10), id) as text").orderBy("id")
    write_csv(df.repartitionByRange(7, "id").sortWithinPartitions("id"), str(tmp_path / "a"))
    got = read_lines(spark, str(tmp_path / "a"), df.schema).collect()
    assert sorted((r.position, r.id) for r in got) == [(i + 1, i) for i in range(1000)]


def test_headers_for_the_same_column_are_an_error(spark, tmp_path):
    spark.createDataFrame([("a", "b")], "`Product` string, `product ` string").write.parquet(
        str(tmp_path / "products.parquet"))
    with pytest.raises(ColumnCollisionError, match="product"):
        read_raw(spark, str(tmp_path), "products")


def test_csv_part_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dealbook.sources.csv.ROWS_PER_FILE", 10)
    rows = spark.range(35).coalesce(1)
    assert write_csv(rows, f"{tmp_path}/rows") == 35
    assert len(list((tmp_path / "rows").glob("*.csv"))) == 4
    back = read_lines(spark, f"{tmp_path}/rows", rows.schema).collect()
    assert sorted((r.position, r.id) for r in back) == [(i + 1, i) for i in range(35)]
