"""Packing of tokenized documents into training sequences of fixed length.

Documents are tokenized and end with a separator id.  Only those longer than a
sequence are cut.  The pieces are then packed in groups of bounded size: a
best-fit start, followed by a local search that moves documents between
sequences with room left, one for one, two for one, or outright.  Every step
raises the sum of squared fills, which drives room together until sequences
become empty.

Packing sees lengths only, so the tokens themselves are never shuffled for it.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 1024
SEPARATOR = 2
#: Documents packed together; the last sequence of each group may stay part empty.
GROUP_DOCS = 8192

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How the byte-level vocabulary cuts a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space that goes on for longer than the pattern search can follow.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def load_tokenizer(ranks: bytes):
    """Byte-pair encoder of a rank file's content; the text of a special token gives its id."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)


def encode(tokenizer, text: str) -> list[int]:
    """Ids of a text; very long white space is one piece, without its last character if a word follows."""
    ids, start = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += tokenizer.encode(text[start : space.start()], allowed_special="all")
        ids += tokenizer._encode_single_piece(text[space.start() : end])
        start = end
    return ids + tokenizer.encode(text[start:], allowed_special="all")


def _cut(ranks, length: int, keep_ids: bool):
    """Task: tokenize texts and cut the long ones; the first piece takes what is left over."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks.value)
        for batch in batches:
            docs, rows, ids = batch.column("doc_id"), [], []
            for row, text in enumerate(batch.column("text")):
                found = encode(tokenizer, text.as_py() or "")
                tokens = np.array([*found, SEPARATOR], "<u4")
                start, end = 0, len(tokens) % length or length
                piece = 0
                while start < len(tokens):
                    part = tokens[start:end]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
                    if keep_ids:
                        ids.append(part.astype(np.int32))
                    piece, start, end = piece + 1, end, end + length
            columns = [np.array(column, np.int64) for column in zip(*rows, strict=True)] or [np.zeros(0, np.int64)] * 5
            arrays = [docs.take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                arrays, names = [*arrays, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return cut


def tokenize(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH, keep_ids: bool = True) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32 and, if wanted, ids.

    A null or empty text gives one piece holding only the separator.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(
        _cut(ranks, length, keep_ids), schema + ", ids array<int>" * keep_ids
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item, longest first, each into the fullest bin that has room."""
    bins = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0  # bit r of rooms is set while a bin with room r exists
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins[item] = chosen
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


def _best_transfer(own: np.ndarray, lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, donor: int, capacity: int):
    """The exchange that moves most tokens out of the donor and raises the squared fills.

    Returns (items leaving, item coming back or -1, bin receiving), or None.
    """
    room = capacity - fill
    offers = [(int(lengths[i]), (int(i),)) for i in own]
    offers += [(int(lengths[i] + lengths[j]), (int(i), int(j))) for a, i in enumerate(own) for j in own[a + 1 :]]
    best, choice = 0, None
    others = np.flatnonzero((fill > 0) & (room > 0) & (np.arange(len(fill)) != donor))
    inside = np.flatnonzero((bins != donor) & (room[bins] > 0))
    for size, leaving in offers:
        if size <= best:
            continue
        if len(leaving) == 1 and len(others):
            open_bins = others[(room[others] >= size) & (fill[others] + size > fill[donor])]
            if len(open_bins):
                best, choice = size, (leaving, -1, int(open_bins[np.argmin(room[open_bins])]))
                continue
        gain = size - lengths[inside]
        target = bins[inside]
        gain = np.where((gain <= room[target]) & (fill[target] + gain > fill[donor]), gain, 0)
        if len(gain) and gain.max() > best:
            at = int(gain.argmax())
            best, choice = int(gain[at]), (leaving, int(inside[at]), int(target[at]))
    return choice


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty as many bins as exchanges between underfull bins can.

    Only bins with room take part.  A pass tries every one of them, emptiest
    first; the search ends when a pass empties none or the fewest possible bins
    are left.
    """
    bins = bins.copy()
    while True:
        fill = np.bincount(bins, weights=lengths).astype(np.int64)
        part = np.flatnonzero(fill[bins] < capacity)
        used = np.unique(bins[part])
        if len(used) <= -(-int(lengths[part].sum()) // capacity):
            return bins
        sizes, where = lengths[part], np.searchsorted(used, bins[part])
        level = fill[used]
        for donor in np.argsort(level, kind="stable"):
            while level[donor]:
                own = np.flatnonzero(where == donor)
                step = _best_transfer(own[np.argsort(-sizes[own])][:16], sizes, where, level, int(donor), capacity)
                if step is None:
                    break
                leaving, coming, receiver = step
                moved = int(sizes[list(leaving)].sum()) - (int(sizes[coming]) if coming >= 0 else 0)
                where[list(leaving)] = receiver
                if coming >= 0:
                    where[coming] = donor
                level[donor] -= moved
                level[receiver] += moved
        bins[part] = used[where]
        if (level > 0).all():
            return bins


def _pack_group(capacity: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        lengths = pieces["length"].to_numpy(np.int64)
        bins = local_search(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        packed = pieces.iloc[order].reset_index(drop=True)
        number = np.unique(bins[order], return_inverse=True)[1]
        before = np.cumsum(packed["length"].to_numpy()) - packed["length"].to_numpy()
        first = np.concatenate([[True], np.diff(number) > 0])
        packed["offset"] = before - before[first][number]
        packed["sequence_id"] = (packed["pack_group"].to_numpy(np.int64) << 32) + number
        return packed.drop(columns="pack_group")

    return pack


def pack_pieces(pieces: DataFrame, n_docs: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset to rows of (doc_id, piece, start, length, ids_crc32).

    Ties go by id, piece and content, so reruns agree.  Full pieces get a
    sequence of their own.
    """
    n_groups = max(1, round(n_docs / GROUP_DOCS))
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_groups))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (
        pieces.select(*names, group.alias("pack_group"))
        .groupBy("pack_group")
        .applyInPandas(
            _pack_group(length),
            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, offset bigint, sequence_id bigint",
        )
    )


def pack_documents(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where every piece of every document goes; see ``tokenize`` and ``pack_pieces``.

    An empty table gives an empty result.  Columns other than doc_id and text
    are left out.
    """
    return pack_pieces(tokenize(docs, ranks_path, length, keep_ids=False), docs.count(), length)


def pack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents with the tokenizer files in the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
