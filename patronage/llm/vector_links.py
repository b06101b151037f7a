"""Near-duplicate vectors by cosine similarity.

Iterative quantization learns rotations under which the signs of the
coordinates make balanced binary codes.  The codes are cut into substrings, one
hash table for each; vectors with a substring that differs in one bit at most
meet in a bucket.  Longer substrings, which larger tables need, are met less
often, so the number of hash tables grows with them.  Vectors whose whole codes are close form clusters, and inside
a cluster all vectors are compared by their original values.

The rotations are fitted on at most ``MAX_SAMPLE`` vectors; every vector is
indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.blocks import comparison_tasks
from patronage.llm.components import connected_components
from patronage.session import checkpoint_root

SIMILAR = 0.9
MAX_SAMPLE = 20_000
ITERATIONS = 30
#: Part of the pairs at the least similarity that is expected to meet in a bucket, whatever the number of vectors.
EXPECTED_RECALL = 0.99
MIN_KEY_BITS, MAX_KEY_BITS = 12, 32
#: Part of the bits that differ on average at the least similarity.
DIFFERING = math.acos(SIMILAR) / math.pi
#: Codes are close up to this part of differing bits.
CLOSE = 0.25
#: Index rows made at a time.
INDEX_ROWS = 1 << 20
BLOCK_VECTORS = 1500


def tables_needed(key_bits: int) -> int:
    """Number of hash tables with which pairs at the least similarity meet as often as expected."""
    same = 1 - DIFFERING
    meet = same**key_bits + key_bits * DIFFERING * same ** (key_bits - 1)
    return math.ceil(math.log(1 - EXPECTED_RECALL) / math.log(1 - meet))


def fit_rotations(sample: np.ndarray, n_bits: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are balanced codes, by iterative quantization.

    Each rotation starts at random and alternates between the codes of the
    rotated sample and the rotation that brings the sample closest to them.
    Codes longer than the vectors use several rotations.
    """
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    centred = sample - centre
    axes = np.linalg.svd(centred, full_matrices=False)[2].T if len(sample) > 1 else np.eye(sample.shape[1])
    reduced, found = centred @ axes, []
    while sum(part.shape[1] for part in found) < n_bits:
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1], axes.shape[1])))[0]
        for _ in range(ITERATIONS):
            codes = np.where(reduced @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(reduced.T @ codes)
            rotation = left @ right
        found.append(axes @ rotation)
    return centre, np.concatenate(found, axis=1)[:, :n_bits]


def _unit_rows(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _encode(model):
    """Task: the binary code of each vector, eight bits to a byte."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, projection = model.value
        for batch in batches:
            if batch.num_rows:
                bits = (_unit_rows(batch.column("embedding")) - centre) @ projection >= 0
                codes = pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("node"), codes], ["node", "code"])

    return encode


def _code_bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _index(n_tables: int, key_bits: int):
    """Task: a row (bucket, code, node) for each table and each bit of its substring left open."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bits = n_tables * key_bits
        weights = 1 << np.arange(key_bits, dtype=np.int64)
        tables = np.arange(n_bits, dtype=np.int64).reshape(n_tables, key_bits) << MAX_KEY_BITS
        step = max(1, INDEX_ROWS // n_bits)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                bits = np.unpackbits(_code_bytes(part.column("code")), axis=1)[:, :n_bits]
                keys = bits.reshape(len(bits), n_tables, key_bits) @ weights
                buckets = (keys[:, :, None] & ~weights) | tables
                rows = part.take(pa.array(np.repeat(np.arange(len(bits)), n_bits)))
                yield rows.append_column("bucket", pa.array(buckets.reshape(-1)))

    return index


def close_in_buckets(buckets: np.ndarray, codes: np.ndarray, furthest: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, sorted by bucket, the nearest earlier row of its bucket with a close code."""
    active, found, partner = np.arange(1, len(buckets)), [], []
    distance = 1
    while len(active):
        active = active[active >= distance]
        active = active[buckets[active] == buckets[active - distance]]
        differing = np.bitwise_count(codes[active] ^ codes[active - distance]).sum(axis=1)
        close = differing <= furthest
        found.append(active[close])
        partner.append(active[close] - distance)
        active, distance = active[~close], distance + 1
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(found or empty), np.concatenate(partner or empty)


def _meet(n_bits: int):
    """Task: links between close codes of a bucket, from rows sorted by bucket."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.RecordBatch | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            buckets, nodes = rows.column("bucket").to_numpy(), rows.column("node").to_numpy()
            one, other = close_in_buckets(buckets, _code_bytes(rows.column("code")), int(CLOSE * n_bits))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[one]), pa.array(nodes[other])], ["a", "b"])
            rest = rows.slice(int(np.searchsorted(buckets, buckets[-1])))

    return meet


def compare_vectors(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of the vectors of one task: their number for each node, and the node that holds its group together.

    Two sides are compared with each other, one side within itself.
    """
    rows = rows.drop_duplicates(["side", "node"]).sort_values(["side", "node"], ignore_index=True)
    unit, side, nodes = _unit_rows(pa.array(rows["embedding"])), rows["side"].to_numpy(), rows["node"].to_numpy()
    linked = unit @ unit.T >= SIMILAR
    np.fill_diagonal(linked, False)
    if side[0] != side[-1]:
        linked &= side[:, None] != side[None, :]
    group = np.arange(len(nodes))
    while True:
        lowest = np.minimum(group, np.where(linked, group[None, :], len(nodes)).min(axis=1))
        if (lowest == group).all():
            break
        group = lowest
    return pd.DataFrame({"node": nodes, "n_links": linked.sum(axis=1), "hub": nodes[group]})


def link_vectors(table: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding).

    Vectors link when their cosine is 0.9 or more in double precision.  Null and
    zero vectors, those with null or non-finite components, and those whose
    length is not the table's most common one link with nothing.  Rows with the
    same id and values count as one vector, and each gets its result.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", "embedding", F.xxhash64("vec_id", "embedding").alias("node"))
    usable = rows.filter(finite & F.exists(value, lambda x: x != 0))
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    if common is None:
        return table.select("vec_id", *alone)
    usable = usable.filter(F.size("embedding") == common.n)

    key_bits = min(MAX_KEY_BITS, max(MIN_KEY_BITS, math.ceil(math.log2(common["count"] + 1))))
    n_tables = tables_needed(key_bits)
    sample = usable.orderBy(F.xxhash64("node"), "node").limit(MAX_SAMPLE).select("embedding").toArrow()
    model = fit_rotations(_unit_rows(sample.column(0).combine_chunks()), n_tables * key_bits)
    codes = usable.select("embedding", "node").mapInArrow(
        _encode(spark.sparkContext.broadcast(model)), "node bigint, code binary"
    ).checkpoint()
    first = codes.groupBy("code").agg(F.min("node").alias("node"))
    equal = codes.join(first.withColumnRenamed("node", "b"), "code").select(F.col("node").alias("a"), "b")
    index = first.mapInArrow(_index(n_tables, key_bits), "code binary, node bigint, bucket bigint")
    met = index.repartition("bucket").sortWithinPartitions("bucket", "node")
    close = met.mapInArrow(_meet(n_tables * key_bits), "a bigint, b bigint")
    clusters = connected_components(equal.unionAll(close)).toDF("node", "cluster")

    members = clusters.select("cluster", "node", F.lit(1).cast("long").alias("size"))
    tasks = comparison_tasks(members, BLOCK_VECTORS)
    compared = (
        usable.select("node", "embedding")
        .join(tasks, "node")
        .groupBy("task")
        .applyInPandas(compare_vectors, "node bigint, n_links bigint, hub bigint")
        .checkpoint()
    )
    counts = compared.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(compared.select("node", "hub")).toDF("node", "group")
    named = rows.join(counts, "node", "left").join(groups, "node", "left")
    named = named.withColumn("group", F.coalesce("group", "node"))
    lowest = named.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return named.join(lowest, "group").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def vector_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
