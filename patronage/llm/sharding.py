"""Uniformly shuffled shards of exactly equal size.

The stored rows are taken as blocks.  A communication matrix says how many rows
each block sends to each cell of each shard; it is drawn so that every
arrangement of the rows is equally likely.  A block's rows are permuted and
dealt out by its line of the matrix, exchanged, and permuted again within their
cell.  Every choice depends only on the seed and on the row's place in its file,
so a task that runs twice gives the same rows.

The matrix is never built whole: blocks are halved again and again, each half
drawing its share of every cell, and a task follows only the halves that lead
to its own block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

N_SHARDS = 24
BLOCK_ROWS = 1 << 20
CELL_ROWS = 1 << 20
#: NumPy draws without return from fewer rows than this.
NUMPY_ROWS = 10**9


def read_with_places(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with ``block``, a struct (file, number), and ``row``, the place in that block.

    Stored columns with these two names are left out.
    """
    at = F.col("_metadata.row_index")
    block = F.struct(F.col("_metadata.file_path").alias("file"), F.floor(at / BLOCK_ROWS).alias("number"))
    rows = spark.read.parquet(path)
    columns = [name for name in rows.columns if name not in ("block", "row")]
    return rows.select(*columns, block.alias("block"), (at % BLOCK_ROWS).alias("row"))


def draw_first(rng: np.random.Generator, first: int, second: int, n: int) -> int:
    """How many of n rows, drawn without return from two groups, come from the first.

    Where there are too many rows for NumPy, each is taken by itself with
    probability n / total.  Those taken are a uniform choice of their number, and
    stay one when the few too many are drawn from them, or the few missing ones
    from the rest.
    """
    total = first + second
    if total < NUMPY_ROWS:
        return int(rng.hypergeometric(first, second, n))
    of_first, of_second = (int(rng.binomial(size, n / total)) for size in (first, second))
    excess = of_first + of_second - n
    if excess > 0:
        return of_first - draw_first(rng, of_first, of_second, excess)
    if excess < 0:
        return of_first + draw_first(rng, first - of_first, second - of_second, -excess)
    return of_first


def draw_share(rng: np.random.Generator, cells: np.ndarray, n: int) -> np.ndarray:
    """How many of n rows, drawn without return, fall to each cell."""
    total = int(cells.sum())
    if total < NUMPY_ROWS:
        return rng.multivariate_hypergeometric(cells, n, method="marginals")
    share = np.zeros_like(cells)
    for i, size in enumerate(map(int, cells)):
        total -= size
        share[i] = draw_first(rng, size, total, n)
        n -= int(share[i])
    return share


def matrix_line(starts: np.ndarray, cells: np.ndarray, block: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that a block sends to each cell, and rows that earlier blocks send there.

    ``starts`` holds the number of rows before each block, and the total at the end.
    """
    low, high, share, before = 0, len(starts) - 1, cells, np.zeros_like(cells)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = draw_share(rng, share, int(starts[middle] - starts[low]))
        if block < middle:
            high, share = middle, left
        else:
            low, share, before = middle, share - left, before + left
    return share, before


def cell_sizes(n_rows: int, n_shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of all cells, the shard of each, and its first slot; shards differ by one row at most."""
    sizes, shards, firsts = [], [], []
    for shard in range(n_shards):
        rows = n_rows // n_shards + (shard < n_rows % n_shards)
        edges = np.linspace(0, rows, max(1, -(-rows // CELL_ROWS)) + 1).astype(np.int64)
        sizes += list(np.diff(edges))
        firsts += list(edges[:-1])
        shards += [shard] * (len(edges) - 1)
    return np.array(sizes, np.int64), np.array(shards, np.int32), np.array(firsts, np.int64)


def _deal(blocks: dict, starts: np.ndarray, cells: np.ndarray, seed: int):
    """Task: the cell of every row, and its place among the rows sent there."""

    def plan(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        share, before = matrix_line(starts, cells, block, seed)
        order = np.random.default_rng([seed, 1, block]).permutation(int(starts[block + 1] - starts[block]))
        return order, np.cumsum(share), before - (np.cumsum(share) - share)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=4)(plan)
        for batch in batches:
            file, number = batch.column("block").flatten()
            owner = np.array([blocks[key] for key in zip(file.to_pylist(), number.to_pylist(), strict=True)], np.int64)
            row = batch.column("row").to_numpy()
            cell, place = np.zeros(len(row), np.int32), np.zeros(len(row), np.int64)
            for block in np.unique(owner):
                order, ends, shift = known(int(block))
                own = owner == block
                at = order[row[own]]
                cell[own] = np.searchsorted(ends, at, side="right")
                place[own] = at + shift[cell[own]]
            kept = batch.drop_columns(["block", "row"])
            yield kept.append_column("cell", pa.array(cell)).append_column("place", pa.array(place))

    return deal


def _settle(cells: np.ndarray, shards: np.ndarray, firsts: np.ndarray, seed: int):
    """Task: the shard and final slot of every row that arrived."""

    def order(cell: int) -> np.ndarray:
        return np.random.default_rng([seed, 2, cell]).permutation(int(cells[cell]))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=8)(order)
        for batch in batches:
            cell, place = batch.column("cell").to_numpy(), batch.column("place").to_numpy()
            slot = np.zeros(len(cell), np.int64)
            for one in np.unique(cell):
                own = cell == one
                slot[own] = firsts[one] + known(int(one))[place[own]]
            kept = batch.drop_columns(["cell", "place"])
            yield kept.append_column("shard", pa.array(shards[cell])).append_column("slot", pa.array(slot))

    return settle


def shuffle_into_shards(placed: DataFrame, n_shards: int = N_SHARDS, seed: int = 0) -> DataFrame:
    """Rows from ``read_with_places`` with their ``shard`` and gapless ``slot`` in it.

    All columns pass through, null or not, whatever their names, but for shard and
    slot, which are replaced; repeated rows are separate rows.  An empty table
    gives an empty result.
    """
    counted = placed.groupBy("block").count().select("block.*", "count").orderBy("file", "number").collect()
    blocks = {(row.file, row.number): i for i, row in enumerate(counted)}
    starts = np.concatenate([[0], np.cumsum([row["count"] for row in counted])]).astype(np.int64)
    cells, shards, firsts = cell_sizes(int(starts[-1]), n_shards)
    columns = [name for name in placed.columns if name not in ("block", "row", "shard", "slot")]
    packed = placed.select(F.struct(*columns).alias("document"), "block", "row")

    def shape(**added: str) -> StructType:
        fields = StructType([packed.schema["document"]])
        for name, kind in added.items():
            fields = fields.add(name, kind)
        return fields

    dealt = packed.mapInArrow(_deal(blocks, starts, cells, seed), shape(cell="integer", place="long"))
    settled = dealt.repartition("cell").mapInArrow(_settle(cells, shards, firsts, seed), shape(shard="integer", slot="long"))
    return settled.select("document.*", "shard", "slot")


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document under the law of equal row counts."""
    docs = read_with_places(spark, f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "block",
        "row",
    )
    return shuffle_into_shards(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
