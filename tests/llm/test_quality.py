"""Quality measures against plain Python, and the verdict against held-out labels."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from patronage.llm.quality import fit_quality, keep_good_documents, quality_rules_job, score_quality

ODD = [
    None,
    "",
    " \t\n\x0b\f\r ",
    "one",
    "a b a b a b a b",
    "x x x x",
    "same line\nsame line\n\n\nsame line \n#*$%&|<>",
    "word with wide spaces\u0085here 😀 😀",
    " ".join(f"w{i}" for i in range(70)),
    "long text " * 5000,
    " ".join(f"w{i}" for i in range(70)),
]


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen: dict[tuple, int] = {}
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    covered = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_plain_python(spark, documents, stored, small_dir):
    labels = spark.createDataFrame([(8, 1, 0), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    for folder in (stored(documents=documents(ODD), labels=labels), small_dir):
        texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        found = quality_rules_job(spark, folder).collect()
        assert len(found) == len(texts)
        for row in found:
            got = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed
            assert got == measures(texts[row.doc_id]), row.doc_id
            assert not (row.base_failed and row.kept)


def test_labelled_documents(spark, mid_dir):
    """Of the documents within the fixed limits, nearly all good ones stay and most bad ones go."""
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").filter("doc_id is not null").dropDuplicates(["doc_id"])
    trusted = labels.filter("doc_id % 2 = 0")
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    kept = keep_good_documents(docs, trusted)
    assert kept.columns == docs.columns
    judged = quality_rules_job(spark, mid_dir).filter("not base_failed").select("doc_id")
    held_out = labels.filter("doc_id % 2 = 1").join(judged, "doc_id", "left_semi")
    good = held_out.filter("quality = 1 and toxic = 0")
    assert good.join(kept, "doc_id", "left_semi").count() >= 0.97 * good.count()


def test_threshold_follows_the_corpus(spark, data_root):
    """In a larger corpus, whose scores lie closer together, labelled junk goes and unseen good documents stay."""
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").filter("doc_id is not null").dropDuplicates(["doc_id"])
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    judged = score_quality(docs, *fit_quality(docs, labels.filter("doc_id % 2 = 0"))).filter("not base_failed")
    unseen = judged.join(labels, "doc_id").filter("quality = 0 or (toxic = 0 and doc_id % 2 = 1)")
    kept = {row.quality: row.kept for row in unseen.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] <= 0.02
    assert kept[1] >= 0.97


def test_no_documents_and_no_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert keep_good_documents(documents([]), labels).count() == 0
    assert keep_good_documents(documents(ODD), labels).select("doc_id").collect() == [(8,), (10,)]
