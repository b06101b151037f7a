"""Removal of lines that many documents share.

Two Bloom filters are filled in one pass: one with the lines seen once, one
with those seen again while already in the first.  Only lines in the second
filter are suspected of repeating; they alone are shuffled, counted exactly and
resolved to the one document that keeps the line.

The filters have a fixed largest size.  A corpus too large for it has more
lines under suspicion, which costs time but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.texts import ascii_lower, let, strip
from patronage.session import checkpoint_root

MIN_CHARS = 20
MIN_DOCS = 3
BITS_PER_DOC = 64
MIN_BITS, MAX_BITS = 1 << 20, 1 << 30
PAGE_BYTES = 1 << 17


def line_keys(text: Column, min_chars: int) -> Column:
    """Long lines as structs (place, a, b): the line's number and two hashes of its key.

    The key is the line without white space at its ends and with A-Z in lower
    case.  Together the hashes have 128 bits and stand for the key.
    """

    def hashed(line: Column, place: Column) -> Column:
        return let(
            ascii_lower(strip(line)),
            lambda key: F.when(
                F.char_length(key) >= min_chars,
                F.struct(place.alias("place"), F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")),
            ),
        )

    return F.filter(F.transform(F.split(text, "\n"), hashed), lambda line: line.isNotNull())


def _bits(hashes: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bit positions of each hash in a filter of n_bits (a power of two)."""
    return hashes & np.uint64(n_bits - 1), (hashes >> np.uint64(32)) & np.uint64(n_bits - 1)


def _has(bloom: np.ndarray, hashes: np.ndarray, n_bits: int) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for at in _bits(hashes, n_bits):
        found &= (bloom[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


def _add(bloom: np.ndarray, hashes: np.ndarray, n_bits: int) -> None:
    for at in _bits(hashes, n_bits):
        np.bitwise_or.at(bloom, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def _fill_filters(n_bits: int):
    """Task: both filters of the lines it reads, as pages that are not empty."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            hashes, counts = np.unique(values, return_counts=True)
            _add(twice, hashes[(counts > 1) | _has(once, hashes, n_bits)], n_bits)
            _add(once, hashes, n_bits)
        for page, start in enumerate(range(0, n_bits // 8, PAGE_BYTES)):
            part = slice(start, start + PAGE_BYTES)
            if once[part].any():
                yield pa.RecordBatch.from_pydict(
                    {"page": pa.array([page], pa.int32()), "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]}
                )

    return fill


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the pages of all tasks laid over each other; a bit set in two first filters counts as twice."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = (np.frombuffer(row[name], np.uint8) for name in ("once", "twice"))
            if row["page"] in merged:
                earlier, again = merged[row["page"]]
                again |= twice | (earlier & once)
                earlier |= once
            else:
                merged[row["page"]] = once.copy(), twice.copy()
    for page, (_, twice) in merged.items():
        yield pa.RecordBatch.from_pydict({"page": pa.array([page], pa.int32()), "twice": [twice.tobytes()]})


def twice_seen_filter(lines: DataFrame, n_bits: int) -> np.ndarray:
    """Bloom filter of the hashes that stand in two or more rows of ``lines.keys``; at most MAX_BITS."""
    pages = (
        lines.select(F.array_distinct(F.transform("keys", lambda k: k["a"])).alias("hashes"))
        .mapInArrow(_fill_filters(n_bits), "page int, once binary, twice binary")
        .repartition("page")
        .mapInArrow(_merge_pages, "page int, twice binary")
    )
    bloom = np.zeros(n_bits // 8, np.uint8)
    for row in pages.toLocalIterator():
        start = row.page * PAGE_BYTES
        bloom[start : start + len(row.twice)] = np.frombuffer(row.twice, np.uint8)
    return bloom


def _suspects(bloom, n_bits: int):
    """Task: one row for each line that the filter holds."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            owner = pc.list_parent_indices(keys)
            lines = keys.flatten()
            hashes = lines.field("a").to_numpy(zero_copy_only=False).view(np.uint64)
            found = pa.array(np.flatnonzero(_has(bloom.value, hashes, n_bits)))
            rows = owner.take(found)
            picked = lines.take(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("digest").take(rows), *picked.flatten()],
                ["doc_id", "digest", "place", "a", "b"],
            )

    return pick


def repeated_line_places(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Numbers of the lines to drop, for each text that loses any: doc_id, digest, places.

    ``digest`` is a hash of the text, which tells rows with the same id apart.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    lines = docs.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        line_keys(F.coalesce("text", F.lit("")), min_chars).alias("keys"),
    )
    n_bits = min(MAX_BITS, max(MIN_BITS, 1 << (docs.count() * BITS_PER_DOC - 1).bit_length()))
    bloom = spark.sparkContext.broadcast(twice_seen_filter(lines, n_bits))
    suspects = lines.mapInArrow(
        _suspects(bloom, n_bits), "doc_id bigint, digest bigint, place int, a bigint, b bigint"
    ).checkpoint()
    shared = (
        suspects.select("a", "b", "doc_id")
        .distinct()
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
    )
    return (
        suspects.join(shared, ["a", "b"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "digest")
        .agg(F.collect_set("place").alias("places"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Documents without the lines that ``min_docs`` or more of them share, plus n_lines and n_dropped.

    The document with the largest id keeps a shared line, each time it holds it.
    Shorter lines stay.  A null or empty text is one empty line and stays as it
    is.  Rows with a null id count as one document, smaller than all others.
    Extra columns pass through, whatever their names, but for n_lines and
    n_dropped, which are replaced.
    """
    others = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    places = repeated_line_places(docs, min_chars, min_docs)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"), F.struct(*others).alias("document"))
    same = F.col("r.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("r.digest") == F.col("p.digest"))
    joined = rows.alias("r").join(places.alias("p"), same, "left").select("text", "document", "places")
    split = joined.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))

    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places"))
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda place: F.get(F.col("lines"), place)), "\n")
    )
    return split.select(
        F.col("document").withField("text", text).alias("document"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select("document.*", "n_lines", "n_dropped")


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after removal for every document, with a digest of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = drop_repeated_lines(docs)
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
