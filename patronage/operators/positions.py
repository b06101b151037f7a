"""Global positions in a total order, computed without funnelling rows into one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves every
row to a single task.  Here the rows are range-partitioned on the sort keys
instead: every task numbers its own sorted slice, the per-slice totals (one
row per slice and group) are prefix-summed, and the offsets are joined back.
A hot sort value is no problem because the range partitioner splits on all
keys, and weighted rows (a value with its count) let a value histogram stand
in for the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.session import checkpoint_root

# Largest side joined by broadcast without a size check failing over to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def join_small(
    big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join a side that is usually small: broadcast it when its row count is within ``limit``,
    otherwise fall back to a shuffle join.  Keys compare null-safely."""
    small_rows = small.count()
    right = F.broadcast(small) if small_rows <= limit else small
    if not on:
        raise ValueError("join_small needs join keys")
    cond = None
    renamed = right
    for key in on:
        renamed = renamed.withColumnRenamed(key, f"__r_{key}")
    for key in on:
        term = big[key].eqNullSafe(renamed[f"__r_{key}"])
        cond = term if cond is None else cond & term
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"__r_{key}" for key in on])


def _local_positions_fn(by: list[str], weight: str | None):
    """Per task: running total of the weight before each row, restarting for every group.

    Rows arrive sorted by the group keys, so a group is a contiguous run; only the
    first run of a batch can continue the last run of the previous batch.
    """

    def _key(pdf, i):
        return tuple(None if pd.isna(v) else v for v in (pdf[c].iat[i] for c in by))

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        last_key = None
        last_total = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                yield pdf.assign(_part=pd.Series([], dtype="int32"), _local=pd.Series([], dtype="int64"))
                continue
            w = pdf[weight].astype("int64").to_numpy() if weight else np.ones(n, dtype="int64")
            if by:
                same = np.ones(n, dtype=bool)
                for c in by:
                    s = pdf[c]
                    prev = s.shift()
                    same &= ((s == prev) | (s.isna() & prev.isna())).to_numpy()
                starts = ~same
                starts[0] = True
                grp = np.cumsum(starts)
                before = pd.Series(w).groupby(grp).cumsum().to_numpy() - w
                first = _key(pdf, 0)
                if last_key is not None and first == last_key:
                    before[grp == 1] += last_total
                last_key = _key(pdf, n - 1)
                last_total = int(before[-1] + w[-1])
            else:
                before = np.cumsum(w) - w + last_total
                last_total = int(before[-1] + w[-1])
            yield pdf.assign(_part=np.int32(part), _local=before.astype("int64"))

    return run


def with_positions(
    df: DataFrame,
    order: Sequence[str],
    *,
    weight: str | None = None,
    by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (zero-based position of the row's first unit in ascending ``order`` within
    its ``by`` group) and ``_n`` (total weight of the group).

    With ``weight`` each row stands for that many units (a value and its count), so the
    positions are those of the expanded rows.  Rows equal in all order keys get an
    arbitrary but consistent order; callers needing distinct ranks pass unique keys.
    """
    by = list(by)
    order = list(order)
    spark = df.sparkSession
    keys = [F.col(k).asc_nulls_first() for k in by + order]
    # Without a number Spark joins small slices: a Python task costs more than numbering a few rows.
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys)
    out_schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField("_part", T.IntegerType(), False), T.StructField("_local", T.LongType(), False)]
    )
    # Materialised once in the shared checkpoint folder: the slice totals and the
    # numbered rows must come from the same partitioning, and the cut lineage
    # survives lost executors.
    checkpoint_root(spark)
    local = ranged.mapInPandas(_local_positions_fn(by, weight), out_schema).checkpoint(eager=True)
    unit = F.col(weight) if weight else F.lit(1)
    totals = local.groupBy("_part", *by).agg(F.sum(unit).cast("bigint").alias("_cnt"))
    grp = Window.partitionBy(*by) if by else Window.partitionBy()
    offsets = totals.select(
        "_part",
        *by,
        F.coalesce(
            F.sum("_cnt").over(grp.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        .cast("bigint")
        .alias("_offset"),
        F.sum("_cnt").over(grp).cast("bigint").alias("_n"),
    )
    if by:
        joined = join_small(local, offsets, ["_part", *by])
    else:
        # At most one row per range partition: bounded by the partition count.
        joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumn("_pos", F.col("_offset") + F.col("_local")).drop("_offset", "_local", "_part")


def ordinal_rank(df: DataFrame, value: str, tie_break: str, *, by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Ascending rank 1..n by ``value`` with ties broken by ascending ``tie_break`` (distinct, gapless)."""
    pos = with_positions(df, [value, tie_break], by=by)
    return pos.withColumn(name, (F.col("_pos") + 1).cast("bigint")).drop("_pos", "_n")


def rank_bin(rank: Column, n: Column, k: int) -> Column:
    """Quantile bin (1..k) of a distinct rank 1..n among the ranks themselves.

    Edges sit at ranks 1 + (n-1)j/k; a rank lies above edge j exactly when
    (n-1)j < k(rank-1), so the bin is ceil(k(rank-1)/(n-1)), at least 1.
    """
    num = F.lit(k) * (rank - 1) + n - 2
    return F.greatest(F.lit(1), F.floor(num / (n - 1))).cast("int")
