"""Pages written to archives and read back, and the merge of sorted captures."""

from __future__ import annotations

import hashlib
import random

import pytest

from patronage.llm.web_archives import (
    RECORD_END, capture_history, merge_runs, read_captures, split_records, url_key, web_archives_job, write_archives,
)

PAGES = "page_id bigint, url string, html string, digest string"


def test_merge_gives_all_items_in_order():
    draw = random.Random(3)
    for _ in range(500):
        runs = [sorted(draw.choices(range(9), k=draw.randint(0, 7))) for _ in range(draw.randint(0, 9))]
        order = list(merge_runs(runs))
        assert [runs[run][place] for run, place in order] == sorted(item for run in runs for item in run)
        assert len(set(order)) == len(order)


def test_pages_survive_the_archives(spark, tmp_path):
    page = "<p>" + "same words " * 20 + "</p>"
    # Made up: payloads that hold the marks by which records are told apart.
    tricky = ["a\r\n\r\nWARC/1.1\r\n\r\nb", "ends in blank lines\r\n\r\n\r\n", "\r\n\r\n", "Grüße   \x00", "\r\n" * 5000]
    texts = [page, None, "", page, "short", "short", page, *tricky]
    ids = [5, 2, 3, 4, 6, 7, None, *range(10, 10 + len(tricky))]
    rows = [(i, f"http://www.Example.org/{n % 3}\n", text, "x") for n, (i, text) in enumerate(zip(ids, texts, strict=True))]
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), f"{tmp_path}/warc", "2024-01-31T00:00:00Z")
    captures = read_captures(spark, f"{tmp_path}/warc")
    got = {row.page_id: row for row in captures.collect()}
    assert len(got) == len(rows)
    for i, text in zip(ids, texts, strict=True):
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[i].captured_at == "2024-01-31T00:00:00Z"
    assert {i: row.refers_to for i, row in got.items() if row.record_type == "revisit"} == {5: 4, None: 4}


def test_history_is_ordered_over_all_ranges(spark):
    draw = random.Random(5)
    fields = "url_key string, captured_at string, page_id bigint, note string"
    rows = [(draw.choice(["org,a)/", "org,b)/x", None]), str(draw.randrange(5)), draw.choice([None, *range(90)]), "n") for _ in range(600)]
    history = capture_history(spark.createDataFrame(rows, fields).repartition(7), range_rows=100)
    assert history.rdd.getNumPartitions() == 6
    got = [tuple(row) for row in history.collect()]
    assert got == sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def test_url_keys_sort_by_domain():
    assert url_key("https://www.Shop.example.org:8080/A?b=c") == "org,example,shop)/A?b=c"
    assert (url_key("example.org"), url_key("")) == ("org,example)", ")")


def test_other_and_cut_files_are_refused():
    whole = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
    assert [block for *_, block in split_records([*whole.split(RECORD_END), *whole.split(RECORD_END)])] == [b"abc"] * 2
    with pytest.raises(ValueError, match="no WARC record"):
        list(split_records([b"<html>"]))
    with pytest.raises(ValueError, match="ends within"):
        list(split_records([b"WARC/1.1\r\nContent-Length: 30", b"abc"]))


def test_empty_table(spark, stored):
    assert web_archives_job(spark, stored(pages=spark.createDataFrame([], PAGES))).count() == 0
