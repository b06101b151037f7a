"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import checkpoint_root

#: Links that a task takes at least, where there are so many; small tables would else leave thousands of tiny files.
LINKS_PER_TASK = 1 << 18


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and order-free hash of a table of distinct links."""
    row = links.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    return row[0], row[1]


def _to_smallest(links: DataFrame, upward: bool, n_tasks: int) -> DataFrame:
    """Link neighbours of each node to the smallest node around it, in at most ``n_tasks`` partitions.

    ``upward`` moves the larger neighbours, otherwise the smaller ones and the
    node itself.  Taken in turn the two steps turn every component into a star
    around its smallest node.
    """
    if upward:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.filter("a <> b").unionAll(smallest.select("a", F.col("low").alias("b")))
    return moved.coalesce(n_tasks).distinct().coalesce(n_tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its smallest node.

    ``links`` has two integer columns.  Loops, repeated links and links in both
    directions are allowed; rows with a null end are ignored.  The lineage is
    cut by a reliable checkpoint after each round.
    """
    checkpoint_root(links.sparkSession)
    first, second = (F.col(name) for name in links.columns)
    current = (
        links.filter(first != second)
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .distinct()
        .checkpoint()
    )
    mark = _fingerprint(current)
    while mark[0]:
        n_tasks = max(1, mark[0] // LINKS_PER_TASK)
        current = current.coalesce(n_tasks)
        current = _to_smallest(_to_smallest(current, True, n_tasks), False, n_tasks).checkpoint()
        previous, mark = mark, _fingerprint(current)
        if mark == previous:
            break
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(current.select("b", "b").distinct().toDF("node", "component"))
