"""Workbook ingest, CSV exports, publication and the incremental customer store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from patronage.operators.segments import load_rules
from patronage.operators.upsert import CustomerMetricsStore
from patronage.plans.segmentation import segment_customers
from patronage.sources import workbook
from patronage.sources.exports import read_id_list, write_id_list
from patronage.sources.published import publish_table, read_published
from patronage.sources.tables import INVOICE_LINE_SCHEMA, SHEET_ROWS_SCHEMA
from patronage.streaming.customers import segment_count_stream

# Invented workbook rows: two header spellings and column orders, a serial date,
# an impossible date, a bad quantity, an empty row, a missing country and a total row.
SHEETS = [
    ("a.xlsx", "Orders", 1, ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]),
    ("a.xlsx", "Orders", 2, ["500", "A1", "MUG", "2", "2023-03-01 08:26:00", "1.5", "12345.0", "United Kingdom"]),
    ("a.xlsx", "Orders", 3, []),
    ("a.xlsx", "Orders", 4, ["501", "A1", None, "-3", "31/02/2023 08:26", "1.5", None, "United Kingdom"]),
    ("a.xlsx", "Orders", 5, ["502", "A1", "MUG", "1O", "2023-03-01 08:26:00", "1.5", None, "United Kingdom"]),
    ("a.xlsx", "Orders", 6, ["TOTAL", None, None, None, None, "3.0"]),
    ("b.xlsx", "Orders (2)", 1, ["country", "unit price", "qty", "invoice date", "invoiceno", "stock code", "customerid"]),
    ("b.xlsx", "Orders (2)", 2, ["France", "2", "4", "44986.35138889", "C600", "B2", ""]),
    ("b.xlsx", "Orders (2)", 3, [None, "2", "4", "44986.35138889", "601", "B2", "7"]),
    ("c.xlsx", "Orders", 1, ["Invoice", "Quantity"]),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = spark.createDataFrame(SHEETS, SHEET_ROWS_SCHEMA)
    return rows, workbook.parse_rows(rows).cache()


def test_accepted_lines(parsed):
    _, p = parsed
    lines = {(r["file_name"], r["row_number"]): r for r in workbook.accepted_lines(p).collect()}
    assert set(lines) == {("a.xlsx", 2), ("b.xlsx", 2)}
    a = lines[("a.xlsx", 2)]
    assert (a["invoice"], a["quantity"], a["price"], a["customer_id"]) == ("500", 2, 1.5, 12345)
    assert a["invoice_date"] == dt.datetime(2023, 3, 1, 8, 26)
    b = lines[("b.xlsx", 2)]
    assert b["invoice_date"] == dt.datetime(2023, 3, 1, 8, 26) and b["customer_id"] is None and b["invoice"] == "C600"


def test_rejects_name_the_first_failing_field(parsed):
    _, p = parsed
    got = {(r["file_name"], r["row_number"]): r["reason"] for r in workbook.rejected_rows(p).collect()}
    assert got == {
        ("a.xlsx", 4): "invoice_date:invalid",
        ("a.xlsx", 5): "quantity:invalid",
        ("a.xlsx", 6): "stock_code:missing",
        ("b.xlsx", 3): "country:missing",
    }


def test_load_summary(parsed):
    rows, p = parsed
    got = {r["file_name"]: (r["sheets"], r["data_rows"], r["accepted"], r["rejected"]) for r in workbook.load_summary(rows, p).collect()}
    assert got == {"a.xlsx": (1, 4, 1, 3), "b.xlsx": (1, 2, 1, 1), "c.xlsx": (1, 0, 0, 0)}


def test_id_list_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="export-test-")
    df = spark.createDataFrame([(0, 12352), (1, 12359)], "position long, customer_id long")
    path = write_id_list(df, folder, "loyal_customers")
    with open(path, newline="") as fh:
        text = fh.read()
    assert text.splitlines()[0] == ",loyal_customers_id" and "\r\n" in text
    back = read_id_list(spark, path, "loyal_customers").orderBy("position").collect()
    assert [(r["position"], r["customer_id"]) for r in back] == [(0, 12352), (1, 12359)]
    write_id_list(df.limit(0), folder, "loyal_customers")
    assert read_id_list(spark, path, "loyal_customers").count() == 0
    assert [f for f in os.listdir(folder) if not f.startswith(".")] == ["loyal_customers.csv"]


def test_publish_replaces_whole_table(spark):
    root = tempfile.mkdtemp(prefix="publish-test-")
    publish_table(spark.range(5), root, "t")
    publish_table(spark.range(3), root, "t")
    assert read_published(spark, root, "t").count() == 3


def test_store_merges_batches_once(spark):
    def line(inv, cust, day, qty):
        ts = dt.datetime(2023, 1, day)
        return (inv, "A", "X", qty, ts, 2.0, cust, "UK", ts)

    first = spark.createDataFrame([line("1", 1, 1, 1), line("2", 1, 2, 1), line("3", 2, 3, 2)], INVOICE_LINE_SCHEMA)
    second = spark.createDataFrame([line("2", 1, 2, 3), line("4", 3, 5, 1)], INVOICE_LINE_SCHEMA)
    store = CustomerMetricsStore(spark, tempfile.mkdtemp(prefix="store-test-"))
    assert store.apply(first, "b1") and store.apply(second, "b2")
    assert not store.apply(second, "b2")
    got = {r["customer_id"]: (r["frequency"], r["monetary"]) for r in store.metrics().collect()}
    assert got == {1: (2, 10.0), 2: (1, 4.0), 3: (1, 2.0)}
    assert store.metrics().filter(F.col("customer_id") == 1).collect()[0]["first_invoice_date"] == dt.datetime(2023, 1, 1)


def test_store_compaction_keeps_metrics(spark):
    def line(inv, cust, day, qty, price=2.0):
        ts = dt.datetime(2023, 1, day)
        return (inv, "A", "X", qty, ts, price, cust, "UK", ts)

    # Invoice "2" is split over three batches; "9" is a cancellation and never counts.
    batches = [
        [line("1", 1, 1, 1), line("2", 1, 2, 1)],
        [line("2", 1, 3, 2), line("3", 2, 3, 2)],
        [line("2", 1, 1, 1, 5.0), line("C9", 2, 4, -1)],
        [line("4", 3, 5, 1), line("5", 3, 6, 4, 0.5)],
        [line("6", 2, 7, 1)],
    ]
    frames = [spark.createDataFrame(rows, INVOICE_LINE_SCHEMA) for rows in batches]
    metrics = {}
    for every in (1, 2, 100):
        store = CustomerMetricsStore(spark, tempfile.mkdtemp(prefix="store-test-"), compact_every=every)
        for i, frame in enumerate(frames):
            assert store.apply(frame, f"b{i}")
        assert not store.apply(frames[1], "b1")
        m = store.manifest()
        assert len(m["deltas"]) == (len(frames) % every if every <= len(frames) else len(frames))
        metrics[every] = sorted(tuple(r) for r in store.metrics().collect())
    assert metrics[1] == metrics[2] == metrics[100]
    got = {r[0]: (r[3], r[4]) for r in metrics[1]}
    assert got == {1: (2, 13.0), 2: (2, 6.0), 3: (2, 4.0)}
    first = {r[0]: r[1] for r in metrics[1]}
    assert first[1] == dt.datetime(2023, 1, 1)


def test_cells_at_the_limits_of_their_types(spark):
    dates = ["999999999", "20230301082600", "99999999999999999999", "2958465", "2958466"]
    header = ("d.xlsx", "Orders", 1, SHEETS[0][3])
    rows = [("d.xlsx", "Orders", i + 2, ["1", "A", "MUG", "1", d, "1", None, "France"]) for i, d in enumerate(dates)]
    for i, quantity in enumerate(["1000000000000000000", "99999999999999999999"]):
        rows.append(("d.xlsx", "Orders", i + 20, ["1", "A", "MUG", quantity, "44986", "1", None, "France"]))
    got = workbook.parse_rows(spark.createDataFrame([header, *rows], SHEET_ROWS_SCHEMA)).collect()
    bad_date, bad_quantity = "invoice_date:invalid", "quantity:invalid"
    assert {r["row_number"]: r["reason"] for r in got} == {
        2: bad_date, 3: bad_date, 4: bad_date, 5: None, 6: bad_date, 20: None, 21: bad_quantity,
    }


def test_stopped_publish_leaves_the_previous_version(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="published-")
    publish_table(spark.range(3), root, "t")
    for step in ("write_text", "rename"):
        with monkeypatch.context() as stopped:
            stopped.setattr(f"patronage.sources.published.{step}", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                publish_table(spark.range(5), root, "t")
        assert read_published(spark, root, "t").count() == 3
    publish_table(spark.range(7), root, "t")
    assert read_published(spark, root, "t").count() == 7


def test_stopped_merge_loses_no_customer(spark, small_dir, monkeypatch):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet").limit(300)
    store = CustomerMetricsStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.apply(lines, "1")
    before = store.metrics().count()
    for step in ("write_text", "rename"):
        with monkeypatch.context() as stopped:
            stopped.setattr(f"patronage.sources.published.{step}", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                store.apply(lines, "2")
        assert store.metrics().count() == before and store.applied_batches() == ["1"]
    assert store.apply(lines, "2")


def test_data_without_a_manifest_is_an_error(spark, small_dir):
    root = tempfile.mkdtemp(prefix="store-")
    spark.range(1).write.parquet(f"{root}/d-0")
    with pytest.raises(RuntimeError, match="no manifest"):
        CustomerMetricsStore(spark, root).apply(spark.read.parquet(f"{small_dir}/invoice_lines.parquet"), "1")


def test_segment_stream_goes_on_after_a_batch_without_bins(spark, small_dir):
    """The first file holds one customer only, which cannot be cut into bins."""
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    rules = spark.read.parquet(f"{small_dir}/segment_rules.parquet")
    folder, one = tempfile.mkdtemp(prefix="stream-"), lines.filter("customer_id is not null").first()["customer_id"]

    def counts_after(more):
        more.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(lines.schema).parquet(f"{folder}/in")
        segment_count_stream(stream, f"{folder}/store", folder, f"{folder}/checkpoint", load_rules(rules)).awaitTermination()

    counts_after(lines.filter(F.col("customer_id") == one))
    with pytest.raises(FileNotFoundError):
        read_published(spark, folder, "segment_counts")
    counts_after(lines.filter(~F.col("customer_id").eqNullSafe(one)))
    expected = segment_customers(lines, rules).groupBy("segment").agg(F.count("*").alias("customers"))
    assert sorted(read_published(spark, folder, "segment_counts").collect()) == sorted(expected.collect())
