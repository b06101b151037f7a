"""Jobs on whole documents against brute force: lines, similar texts, mix, packing, shards."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from patronage.llm.mixing import source_mix_job
from patronage.llm.packing import best_fit, local_search, pack_job
from patronage.llm.repeated_lines import repeated_lines_job
from patronage.llm.sharding import shard_documents_job

WORD = r"[^\x20\x09-\x0D]+"
SHARED = "This line stands in many of the documents"
PROSE = " ".join(f"word{i}" for i in range(40))
ODD = [
    None,
    "",
    f"{SHARED}\nfirst",
    f"  {SHARED.upper()}\t\n{SHARED}\nsecond\r\n",
    f"third\n{SHARED}",
    f"x\n{SHARED} \n\n",
    PROSE,
    PROSE.upper() + " more",
    PROSE + " and quite a few words that are not there in the others",
    "four words are here",
    "FOUR words\nare here",
    "one",
    " \t\n ",
    "é" * 19 + "\n" + "é" * 20,
    "é" * 20,
    "é" * 20,
    "long text with words " * 20000,
    "before" + " " * 1_100_000 + "after",
    "x" * 5000,
    "x" * 4106 + "y" + "x" * 893,
    PROSE,
]
IDS = [*range(len(ODD) - 1), 6]


def component_of(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {node: root(node) for node in nodes}


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


@pytest.fixture(params=["odd", "stored"])
def folder(request, documents, stored, small_dir) -> str:
    return stored(documents=documents(ODD, IDS)) if request.param == "odd" else small_dir


def rows_of(spark, folder: str) -> list:
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_repeated_lines(spark, folder):
    docs, holders = rows_of(spark, folder), defaultdict(set)
    for row in docs:
        for line in (row.text or "").split("\n"):
            holders[key(line)].add(row.doc_id)
    expected = []
    for row in docs:
        lines = (row.text or "").split("\n")
        gone = [len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and row.doc_id != max(holders[key(x)]) for x in lines]
        left = "\n".join(line for line, drop in zip(lines, gone, strict=True) if not drop)
        expected.append((row.doc_id, len(lines), sum(gone), hashlib.sha256(left.encode()).hexdigest()))
    assert sorted(map(tuple, repeated_lines_job(spark, folder).collect())) == sorted(expected)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [key(word) for word in re.findall(WORD, text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_source_mix(spark, folder):
    found = source_mix_job(spark, folder).collect()
    texts = Counter((row.doc_id, len(re.findall(WORD, row.text or ""))) for row in rows_of(spark, folder))
    assert Counter((row.doc_id, row["size"]) for row in found) == texts
    sizes, largest, taken, target = Counter(), Counter(), Counter(), {}
    for row in found:
        sizes[row.source] += row["size"]
        largest[row.source] = max(largest[row.source], row["size"])
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken <= 2 * row["size"]
    assert all(row.source_size == sizes[row.source] for row in found)
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    full, budget = set(), 1.5 * sum(sizes.values())
    while True:
        rest = (budget - sum(2 * sizes[n] for n in full)) / sum(weights[n] for n in names if n not in full)
        over = {n for n in names if n not in full and weights[n] * rest > 2 * sizes[n]}
        if not over:
            break
        full |= over
    for name in names:
        assert target[name] == pytest.approx(2 * sizes[name] if name in full else weights[name] * rest)
        assert abs(taken[name] - target[name]) <= 2 * largest[name]
    assert sorted(map(str, found)) == sorted(map(str, source_mix_job(spark, folder).collect()))


def test_packing(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, tokens = defaultdict(list), 0
    found = pack_job(spark, folder).collect()
    sequences = defaultdict(list)
    for row in found:
        pieces[row.doc_id].append((row.start, row.piece, row.length, row.ids_crc32))
        sequences[row.sequence_id].append((row.offset, row.length))
    expected = defaultdict(list)
    for row in rows_of(spark, folder):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        tokens += len(ids)
        first = len(ids) % 1024 or 1024
        for piece, (start, end) in enumerate(zip([0, *range(first, len(ids), 1024)], range(first, len(ids) + 1, 1024), strict=True)):
            expected[row.doc_id].append((start, piece, end - start, zlib.crc32(ids[start:end].tobytes())))
    assert {i: sorted(p) for i, p in pieces.items()} == {i: sorted(p) for i, p in expected.items()}
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= 1.02 * tokens / 1024 + 1


def test_swaps_empty_a_bin():
    lengths, bins = np.array([6, 3, 5, 4, 1, 1]), np.array([0, 0, 1, 1, 2, 2])
    assert len(np.unique(local_search(lengths, bins, 10))) == 2
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 500)
    packed = local_search(lengths, best_fit(lengths, 100), 100)
    assert np.bincount(packed, weights=lengths).max() <= 100


def test_shards(spark, folder):
    found, docs = shard_documents_job(spark, folder).collect(), rows_of(spark, folder)
    texts = [(row.doc_id, (row.text or "").encode()) for row in docs]
    expected = Counter((i, len(text) + 8, zlib.crc32(text)) for i, text in texts)
    assert Counter((row.doc_id, row["size"], row.text_crc32) for row in found) == expected
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[shard]) for shard in range(24)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(docs)
