"""Workbooks loaded again, corrected, and in parts; the typed line table."""

from __future__ import annotations

import datetime as dt

import pytest

from patronage.plans.ingest import line_table_load_job, load_line_table, workbook_ingest_job
from patronage.session import glob_files
from patronage.sources.tables import INVOICE_LINE_SCHEMA, SHEET_ROWS_SCHEMA, SchemaMismatch
from patronage.sources.workbook import accepted_lines, parse_rows, read_sheets, rejected_rows, store_sheets
from patronage.streaming.workbooks import ingest_uploads, upload_stream

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def row(number, quantity="1", name="007"):
    cells = [str(number), "A", "MUG", quantity, "2023-03-01 08:26:00", "2.5", "7.0", "France"]
    return (name, "Orders", number, HEADER if number == 1 else cells)


@pytest.fixture
def sheets(spark):
    return lambda rows: spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)


def numbers(rows) -> list:
    return sorted((r.file_name, r.row_number) for r in rows.collect())


def test_a_corrected_workbook_replaces_lines_and_rejects(spark, sheets, tmp_path):
    path = str(tmp_path / "rows")
    store_sheets(sheets([row(1), row(2), row(3, "12 pcs"), row(4), row(1, name="other"), row(2, "?", "other")]), path)
    assert numbers(rejected_rows(read_sheets(spark, path))) == [("007", 3), ("other", 2)]
    store_sheets(sheets([row(1), row(2), row(3)]), path)
    assert numbers(accepted_lines(read_sheets(spark, path))) == [("007", 2), ("007", 3)]
    assert numbers(rejected_rows(read_sheets(spark, path))) == [("other", 2)]
    store_sheets(sheets([row(1), row(1, name="other")]), path)
    assert accepted_lines(read_sheets(spark, path)).count() == rejected_rows(read_sheets(spark, path)).count() == 0


@pytest.mark.parametrize("cut", [1, 2, 4])
@pytest.mark.parametrize("last_first", [False, True])
def test_parts_give_the_same_table_as_the_whole(spark, sheets, tmp_path, cut, last_first):
    whole = [row(1), row(2), row(3, "n/a"), row(4), row(5)]
    parts = [whole[:cut], whole[cut:]][:: -1 if last_first else 1]
    for part in [*parts, parts[1]]:  # the last part is replayed
        store_sheets(sheets(part), str(tmp_path / "rows"), parts=True)
    stored, parsed = read_sheets(spark, str(tmp_path / "rows")), parse_rows(sheets(whole))
    assert sorted(accepted_lines(stored).collect()) == sorted(accepted_lines(parsed).collect())
    assert sorted(rejected_rows(stored).collect()) == sorted(rejected_rows(parsed).collect())


def test_uploads_go_on_after_a_restart(spark, sheets, tmp_path):
    for part in ([row(3), row(4, "x")], [row(1), row(2)]):
        sheets(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        ingest_uploads(upload_stream(spark, str(tmp_path / "in")), str(tmp_path / "rows"), str(tmp_path / "state")).awaitTermination()
    stored = read_sheets(spark, str(tmp_path / "rows"))
    assert numbers(accepted_lines(stored)) == [("007", 2), ("007", 3)]
    assert numbers(rejected_rows(stored)) == [("007", 4)]


def test_a_rerun_of_the_jobs_returns_the_same_rows(spark, small_dir):
    for job in (workbook_ingest_job, line_table_load_job):
        first = job(spark, small_dir).collect()
        assert len(first) > 0 and sorted(map(str, job(spark, small_dir).collect())) == sorted(map(str, first))


def test_line_table_keeps_every_row_and_checks_types(spark, tmp_path):
    at = dt.datetime(2023, 5, 17, 8)
    rows = [("1", "A", None, 1, at, price, None, "France", at) for price in (float("nan"), 2.0, 2.0)]
    lines = spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)
    for _ in range(2):
        got = load_line_table(lines, str(tmp_path / "lines")).collect()
        assert sorted((r.price or 0, r.invoice_month) for r in got) == [(0, dt.date(2023, 5, 1))] + [(2.0, dt.date(2023, 5, 1))] * 2
    with pytest.raises(SchemaMismatch):
        load_line_table(lines.withColumn("quantity", lines.price), str(tmp_path / "other"))


def test_files_of_many_folders_are_found_together(spark, tmp_path):
    for name in ("upload=b", "upload=a", "other"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "rows.parquet").touch()
    found = glob_files(spark, f"{tmp_path}/upload=*/*.parquet")
    assert [path.split("/")[-2] for path in found] == ["upload=a", "upload=b"]
    assert glob_files(spark, f"{tmp_path}/missing/*") == []
