"""Stretches of text that repeat themselves: finding them and keeping one copy.

A run is a longest stretch of words with a smallest period, such as a sentence
said ten times in a row.  Texts are taken in bounded groups; a group's suffix
array is sorted by doubling, with words of different texts never equal.  Each
interval of suffixes that share exactly d words is then tested for squares of
period d: for every suffix outside the interval's largest part, the inverse
array tells whether the suffix d words before or after it lies in the interval
as well.  Squares are moved left as far as the repetition goes, and those that
only repeat a shorter period are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.llm.texts import WHITE_SPACE, WHITE_SPACE_RUN

MIN_WORDS = 6
MIN_REPEATS = 4
#: Texts are searched together up to this many bytes; a longer text is searched alone.
GROUP_BYTES = 1 << 20

RUNS = T.ArrayType(
    T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False
)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes, the place of each suffix (and -1 for the end), and the length that neighbours share."""
    n = len(symbols)
    suffixes = np.argsort(symbols)
    ordered = symbols[suffixes]
    first = np.append(True, ordered[1:] != ordered[:-1])
    place = np.full(n + 1, -1, np.int64)
    place[suffixes] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    shared = np.zeros(n, np.int64)
    open_places = np.flatnonzero(~(first & np.append(first[1:], True)))
    length, earlier = 1, []
    while len(open_places):
        earlier.append(place.astype(np.int32))
        own = suffixes[open_places]
        key = place[own] * (n + 1) + place[np.minimum(own + length, n)] + 1
        order = np.argsort(key)
        own, key = own[order], key[order]
        suffixes[open_places] = own
        first = np.append(True, key[1:] != key[:-1])
        parted = open_places[1:][first[1:] & (place[own[1:]] == place[own[:-1]])]
        left, right = suffixes[parted - 1], suffixes[parted]
        common = np.full(len(parted), length)
        for level in range(len(earlier) - 2, -1, -1):
            common += (earlier[level][left + common] == earlier[level][right + common]) << level
        shared[parted] = common
        place[own] = np.maximum.accumulate(np.where(first, open_places, 0))
        open_places = open_places[~(first & np.append(first[1:], True))]
        length *= 2
    return suffixes, place, shared


def last_at_most(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each place, the nearest earlier one whose value is not larger; the first value is the least of all."""
    levels = [values]
    while len(levels[-1]) > 1:
        if len(levels[-1]) % 2:
            levels[-1] = np.append(levels[-1], np.iinfo(np.int64).max)
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    limit, block, height = values[at], at - 1, np.zeros(len(at), np.int64)
    rest = np.arange(len(at))
    for level, least in enumerate(levels):
        found = least[block[rest]] <= limit[rest]
        height[rest[found]] = level
        rest = rest[~found]
        if not len(rest):
            break
        block[rest] = (block[rest] - 1) >> 1
    for level in range(int(height.max(initial=0)), 0, -1):
        inner = np.flatnonzero(height >= level)
        right = 2 * block[inner] + 1
        block[inner] = right - (levels[level - 1][right] > limit[inner])
    return block


def last_squares(symbols: np.ndarray, repeats: int) -> np.ndarray:
    """Rows (end, period) of the places where a stretch of at least ``repeats`` periods ends."""
    suffixes, place, shared = suffix_array(symbols)
    n, at = len(symbols), np.flatnonzero(shared)
    if not len(at):
        return np.zeros((0, 2), np.int64)
    before = last_at_most(shared, at)
    after = n - last_at_most(np.append(shared, 0)[::-1], n - at)
    order = np.argsort(shared[at], kind="stable")
    at, before, after = at[order], before[order], after[order]
    period = shared[at]

    # Neighbouring rows of one period border the parts of one interval: the first part lies
    # before the first row, every other part begins at its row.
    opens = shared[before] < period
    heads, interval = np.flatnonzero(opens), np.cumsum(opens) - 1
    low, high = before[heads], after[np.append(heads[1:], len(at)) - 1]
    size, first_size = after - at, at[heads] - low
    largest = np.maximum.reduceat(size, heads)
    left_out = np.flatnonzero((size == largest[interval]) & (first_size < largest)[interval])
    left_out = left_out[np.append(True, interval[left_out[1:]] != interval[left_out[:-1]])[: len(left_out)]]
    size[left_out] = 0
    first_size[first_size >= largest] = 0

    begins, sizes = np.append(low, at), np.append(first_size, size)
    owner = np.repeat(np.append(np.arange(len(heads)), interval), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    suffix = suffixes[np.repeat(begins, sizes) + within]
    period, low, high = period[heads][owner], low[owner], high[owner]

    def inside(start: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        found = place[np.clip(start, -1, n)]
        return (found >= low[rows]) & (found < high[rows])

    found = []
    for start in (suffix, suffix - period):
        rows = np.flatnonzero(inside(start) & inside(start + period))
        for back in range(1, repeats - 1):
            rows = rows[inside(start[rows] - back * period[rows], rows)]
        start, step = start[rows], period[rows]
        ends = start + 2 * step
        goes_on = (ends < n) & (symbols[np.minimum(ends, n - 1)] == symbols[start + step])
        found.append(np.stack([ends, step], axis=1)[~goes_on])
    return np.unique(np.concatenate(found), axis=0)


def repetition_start(symbols: np.ndarray, start: int, period: int) -> int:
    """How far left the repetition that holds from ``start`` on begins."""
    width = 64
    while start > 0:
        low = max(0, start - width)
        differ = np.flatnonzero(symbols[low:start] != symbols[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, width = low, 2 * width
    return start


def find_runs(symbols: np.ndarray, min_length: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (start, length, period) of all runs with enough symbols and repeats, by start and period."""
    runs: list[tuple[int, int, int]] = []
    last_end, covered = -1, 0
    for end, period in last_squares(symbols, repeats).tolist():
        if end == last_end and 2 * period <= covered:
            continue  # several times a shorter period
        start = repetition_start(symbols, end - repeats * period, period)
        last_end, covered = end, end - start
        if covered >= min_length:
            runs.append((start, covered, period))
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the number of words before each text and at the end."""
    lists = pc.split_pattern_regex(pc.ascii_trim(texts.fill_null(""), WHITE_SPACE), WHITE_SPACE_RUN)
    flat, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    holds = pc.not_equal(flat, "")
    empty = pc.list_parent_indices(lists).filter(pc.invert(holds)).to_numpy()
    counts[empty] = 0
    return flat.filter(holds), np.append(0, np.cumsum(counts))


def _collapse(min_length: int, repeats: int):
    """Task: the runs of each text, and the text without their repeats."""

    def search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        words, edges = split_words(texts)
        codes = words.dictionary_encode()
        owner = np.repeat(np.arange(len(texts)), np.diff(edges))
        symbols = owner * len(codes.dictionary) + codes.indices.to_numpy()
        runs = find_runs(symbols, min_length, repeats)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        stays = np.cumsum(change[:-1]) == 0
        kept_edges = np.append(0, np.cumsum(stays))[edges]
        kept = pa.LargeListArray.from_arrays(pa.array(kept_edges), words.filter(pa.array(stays)))
        first_word = edges[np.searchsorted(edges, runs[:, 0], side="right") - 1] if len(runs) else runs[:, 0]
        fields = [pa.array(column) for column in (runs[:, 0] - first_word, runs[:, 1], runs[:, 2])]
        rows = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        run_edges = np.searchsorted(runs[:, 0], edges).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(run_edges), rows), pc.binary_join(kept, " ").cast(pa.string())

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            row, before = 0, 0
            while row < len(texts):
                last = max(row + 1, int(np.searchsorted(ends, before + GROUP_BYTES, side="right")))
                runs, collapsed = search(texts.slice(row, last - row))
                group = batch.slice(row, last - row)
                yield pa.RecordBatch.from_arrays([group.column(0), runs, collapsed], ["document", "runs", "collapsed"])
                row, before = last, int(ends[last - 1])

    return collapse


def collapse_runs(docs: DataFrame, min_length: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """Documents with their ``runs`` and the text ``collapsed`` to one period of each run.

    A run (start, length, period), in words from 0, has at least ``min_length`` words and
    ``repeats`` (two or more) times its period.  ``collapsed`` holds the other words, joined by
    one space.  A null or empty text has no runs and collapses to an empty one.  Repeated rows
    are searched each by itself, an empty table gives an empty result, and all other columns
    pass through; those named runs or collapsed are replaced.  A task needs about a hundred
    bytes for each word of its longest text, and more if that text repeats itself.
    """
    if repeats < 2:
        raise ValueError("a run has at least two repeats")
    others = [name for name in docs.columns if name not in ("runs", "collapsed")]
    narrow = docs.select(F.struct(*others).alias("document"), "text")
    schema = narrow.select("document").schema.add("runs", RUNS).add("collapsed", T.StringType())
    return narrow.mapInArrow(_collapse(min_length, repeats), schema).select("document.*", "runs", "collapsed")


def strongest_run(runs: Column) -> Column:
    """The run with most repeats of its period, compared exactly; the first of equal ones, null if there is none."""
    return F.aggregate(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
