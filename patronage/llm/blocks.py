"""Dividing clusters of any size into comparison tasks of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_tasks(members: DataFrame, block_size: int, size_ratio: int = 100) -> DataFrame:
    """Where each node is compared: (node, task, side), from (cluster, node, size).

    A small cluster shares a task with others.  A large one is divided into
    blocks of nodes of like size, with at most about ``block_size`` in total.
    Each block by itself, and each two blocks whose sizes allow a link, make a
    task; the smaller of two linked nodes has at least ``size_ratio`` hundredths
    of the larger one's size.
    """
    total = members.groupBy("cluster").agg(F.sum("size").alias("total"))
    placed = members.join(total, "cluster")
    small = F.col("total") <= block_size // 4
    n_shared = max(1, math.ceil((total.filter(small).agg(F.sum("total")).first()[0] or 0) / block_size))
    shared = placed.filter(small).select(
        "node", F.pmod(F.xxhash64("cluster"), F.lit(n_shared)).alias("task"), F.lit(0).alias("side")
    )

    large = placed.filter(~small).withColumn("level", F.floor(F.log2(F.col("size").cast("double")) * 8))
    levels = large.groupBy("cluster", "level").agg(
        F.sum("size").alias("held"), F.min("size").alias("least"), F.max("size").alias("most")
    )
    levels = levels.withColumn("parts", F.ceil(F.col("held") / F.lit(block_size)).cast("int"))
    blocks = levels.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    name = F.struct("level", "part")
    left = blocks.select("cluster", name.alias("x"), F.col("most").alias("x_most"))
    right = blocks.select("cluster", name.alias("y"), F.col("least").alias("y_least"))
    pairs = left.join(right, "cluster").filter((F.col("x") <= F.col("y")) & (100 * F.col("x_most") >= size_ratio * F.col("y_least")))
    task = F.xxhash64("cluster", "x", "y").alias("task")
    sides = pairs.select("cluster", F.col("x").alias("block"), task, F.lit(0).alias("side")).unionAll(
        pairs.filter("x <> y").select("cluster", F.col("y").alias("block"), task, F.lit(1).alias("side"))
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    in_block = large.join(levels.select("cluster", "level", "parts"), ["cluster", "level"]).select(
        "cluster", "node", F.struct("level", part.alias("part")).alias("block")
    )
    return shared.unionAll(in_block.join(sides, ["cluster", "block"]).select("node", "task", "side"))
