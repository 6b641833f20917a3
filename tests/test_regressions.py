"""Small cases that once gave wrong answers. All rows are made up for the tests."""

from __future__ import annotations

import glob

from conftest import data_root
from helpers import assert_same_rows
from pyspark.sql import functions as F

from fleetledger.config import DEFAULT, ReportConfig
from fleetledger.functions.microdata import extract_items
from fleetledger.plans import ledger, listings, publish, reports
from fleetledger.schemas import SCHEMAS


def test_export_is_one_csv_with_unchanged_line_breaks(spark, tmp_path):
    spark.conf.unset("spark.sql.legacy.javaCharsets")
    df = spark.createDataFrame([("a\nb", "c\r\nd", "é")] * 3, "brand string, name string, color string").repartition(3)
    for c in listings.FIELD_NAMES[3:]:
        df = df.withColumn(c, df.brand.substr(1, 1))
    out = str(tmp_path / "export")
    assert listings.write_counting_lossy(df, out) == 3
    data = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out}/part-*")))
    want = ";".join(listings.CSV_HEADER) + "\r\n" + ('"a\nb";"c\r\nd";?' + ";a" * 7 + "\r\n") * 3
    assert data == want.encode("cp1251")
    assert [tuple(r) for r in spark.read.parquet(f"{out}-unmappable").collect()] == [("é", 3)]


def test_first_meta_decides_even_without_content():
    html = '<span itemtype="T"><meta itemprop="p"><meta itemprop="p" content="later"></span>'
    assert extract_items(html, "T", ["p"]) == [[None]]


def test_price_with_line_feed_is_not_digits_only(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "price string")
    assert [r.price for r in listings.priced_offers(df).collect()] == ["12"]


def test_stage_key_names_the_lessor_label():
    assert ReportConfig(lessor_label="x").settings_key() != ReportConfig().settings_key()


def test_versions_tied_across_periods_leave_one_current_line(spark):
    rows = [{"line_id": 1, "fiscal_year": 2022, "fiscal_period": p, "account": 3101001000, "amount": None} for p in (5, 6)]
    lines = spark.createDataFrame([[r.get(c) for c in SCHEMAS["ledger_lines"].names] for r in rows], SCHEMAS["ledger_lines"])
    assert [r.fiscal_period for r in ledger.current_lines(lines).collect()] == [6]
    assert ledger.scan_lines(lines, ledger.period_predicate(DEFAULT)).count() == 1
    assert ledger.scan_lines(lines, ledger.period_predicate(DEFAULT.with_period(2022, 5))).count() == 0


def test_needed_columns_of_current_lines_equal_those_of_whole_rows(spark):
    lines = spark.read.schema(SCHEMAS["ledger_lines"]).parquet(f"{data_root('odd')}/ledger_lines.parquet")
    some = ledger.current_lines(lines, ["line_id", "wagon_no", "amount"])
    whole = ledger.current_lines(lines).select("line_id", "wagon_no", "amount")
    assert some.exceptAll(whole).count() == whole.exceptAll(some).count() == 0
    assert "line_text" not in some._jdf.queryExecution().executedPlan().toString()


def test_first_published_period_may_be_empty(spark, tmp_path):
    cfg = DEFAULT.with_period(1999, 1)
    back = publish.ledger_detail_export(spark, data_root("sf0.001"), cfg, str(tmp_path / "detail"))
    assert back.columns == publish.DETAIL_COLUMNS and back.count() == 0


def test_receipts_against_write_offs(spark, duck):
    root = data_root("sf0.01")
    rows = reports.lessor_receipt_reconciliation(spark, root)
    assert_same_rows(rows.where("fiscal_year = 2022 and fiscal_period = 6"), duck(root), reports.LESSOR_RECEIPT_RECONCILIATION_SQL)


def test_lines_without_a_gap_are_dealt_over_many_tasks(spark):
    lines = spark.range(2000).selectExpr("id AS line_id", "7L AS wagon_no", "id % 100 = 0 AS gap")
    master = spark.createDataFrame([(7, "tank"), (8, "flat")], "wagon_no bigint, type string").groupBy("wagon_no").agg(F.min("type").alias("type"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ledger.lookup_join(lines, master, "wagon_no", F.col("gap"))
        rows = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.count("type").alias("known")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r.known for r in rows) == 20 and sum(r.n for r in rows) == 2000
    assert max(r.n for r in rows) < 1000
