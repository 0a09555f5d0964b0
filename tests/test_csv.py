"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

import csv

from martwright.plans import autoload, load
from tests.shop import export, rows, write_sources

TIER_HEADER = "crm_id,tier,valid_from"


def test_only_first_line_is_header_and_reload_overwrites(
    spark, tmp_path, warehouse_dir
):
    lines = [
        *export(
            "a.csv",
            "raw_tier_history",
            TIER_HEADER,
            TIER_HEADER,
            "C1,Gold,x",
            "C1,Gold,x",
        ),
        *export("headless.csv", "raw_tier_history", None, "C2,Gold,x"),
        *export("other.csv", "raw_products", "name", "ladle"),
    ]
    source = write_sources(tmp_path / "source", csv_export_lines=lines)
    for _ in range(2):
        counts_df = load.load_raw_csv(spark, source, warehouse_dir)
    assert rows(counts_df.filter("file_count > 0")) == [("raw_tier_history", 2, 4, 0)]
    loaded = rows(spark.table("raw.raw_tier_history"), "crm_id")
    assert loaded == [("C1",), ("C1",), ("C2",), ("crm_id",)]


def test_rejected_export_lines_record_source_file_name(spark, tmp_path, warehouse_dir):
    lines = export(
        "may, week 1%.csv", "raw_orders", "id", "O1,,,,,,,", None, "O2,,,n/a,,,,"
    )
    source = write_sources(tmp_path / "source", csv_export_lines=lines)
    load.load_raw_csv(spark, source, warehouse_dir)
    load.load_orders_csv(spark, source, warehouse_dir)
    expected = [("raw_orders", "may, week 1%.csv", 4, "O2,,,n/a,,,,", "bad_amount")]
    assert rows(spark.table(load.REJECTED_LINES)) == expected
    assert rows(spark.table("quarantine.order_lines")) == expected
    assert rows(spark.table(load.UNEXPECTED_HEADERS)) == [
        ("raw_orders", "may, week 1%.csv", "id")
    ]


def test_schema_inference_uses_per_file_headers(spark, tmp_path, warehouse_dir):
    lines = [
        *export("a.csv", "stock list", "\ufeffn,N,n", *["01,a,x"] * 60, "x,a,1", "1,a"),
        *export("b.csv", "stock list", ",n", *["2025-01-31,1"] * 600, ",-0"),
        *export("c.csv", "stock list", None, "5"),
        *export("d.csv", "raw_tier_history", "tier"),
    ]
    source = write_sources(tmp_path / "source", csv_export_lines=lines)
    assert rows(autoload.load_csv_autodetect(spark, source, warehouse_dir)) == [
        ("raw_tier_history", "tier", "string", 0, 0, 0, 0),
        ("stock list", "N", "string", 661, 2, 601, 1),
        ("stock list", "n", "bigint", 661, 2, 0, 2),
        ("stock list", None, "date", 661, 2, 61, 1),
    ]
    assert spark.table("detected.stock_list").columns == ["unnamed", "n", "N_3"]
    rejected = rows(
        spark.table(autoload.REJECTED_LINES), "line_no", "line_text", "reject_reason"
    )
    assert rejected == [(62, "x,a,1", "bad_type"), (63, "1,a", "bad_shape")]
    assert rows(spark.table(autoload.UNEXPECTED_HEADERS), "file_name") == [("d.csv",)]
