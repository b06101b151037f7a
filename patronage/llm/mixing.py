"""Mixing sources to target weights by systematic sampling.

Each document expects ``target / source size`` copies.  The expected copies of
a source are summed in a fixed order, one offset is added, and a document is
emitted once for each whole number that its part of the sum crosses.  It thus
gets its expected copies rounded down or up, and the order (by size class)
keeps the words taken close to the target.

Places in the order come from counts per small cell of a source, so no source
is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.texts import word_count
from patronage.session import checkpoint_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2.0
#: Cells of a source: size classes per doubling of the size, and hash buckets in each class.
CLASSES_PER_DOUBLING = 16
BUCKETS = 64


def source_targets(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Target of every source from (source, source_size).

    Sources ordered by code point, null last, take the weights in turn and
    divide ``share`` times the total size.  No target exceeds ``max_repeats``
    times its source; the excess goes to the others by weight.

    With the sources ordered by size per weight, those that reach their limit
    come first, so one pass of running sums finds the level that the rest share:
    the first that the next source does not reach, which is also the highest of
    those that a source does not reach.
    Only one row for each source takes part.
    """
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    before = everything.orderBy("per_weight", "place").rowsBetween(Window.unboundedPreceding, -1)
    weighed = sizes.withColumn("place", place).withColumn("weight", cycle[F.col("place") % len(weights)])
    level = (
        weighed.withColumn("limit", F.col("source_size") * F.lit(max_repeats))
        .withColumn("per_weight", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("full", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("full")) / F.col("open_weight"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("per_weight"), F.col("level"))).over(everything))
    )
    target = F.least("limit", F.col("weight") * F.coalesce("level", F.lit(float("inf"))))
    return level.select("source", "source_size", target.alias("target"))


def _running_count(cells: DataFrame) -> DataFrame:
    """Documents of the source in earlier cells, through sums per size class."""
    in_class = Window.partitionBy("source", "size_class").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    by_class = Window.partitionBy("source").orderBy("size_class").rowsBetween(Window.unboundedPreceding, -1)
    classes = cells.groupBy("source", "size_class").agg(F.sum("n").alias("n"))
    classes = classes.withColumn("earlier", F.coalesce(F.sum("n").over(by_class), F.lit(0))).drop("n")
    inner = cells.withColumn("inside", F.coalesce(F.sum("n").over(in_class), F.lit(0)))
    return _join_by_name(inner, classes, ["source", "size_class"]).withColumn("before", F.col("earlier") + F.col("inside"))


def _join_by_name(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
    """Inner join in which null equals null, keeping the left side's key columns."""
    renamed = right.withColumnsRenamed({name: f"_{name}" for name in names})
    condition = F.lit(True)
    for name in names:
        condition = condition & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return left.join(renamed, condition).drop(*[f"_{name}" for name in names])


def _chance(*of: Column) -> Column:
    """A number in [0, 1) that depends only on the values."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / F.lit(float(1 << 30))


def with_copies(sized: DataFrame, seed: int = 0) -> DataFrame:
    """Add source_size, target and copies to rows of (doc_id, source, size, digest, ...).

    ``digest`` tells rows with the same id apart, so that reruns agree.  A source
    without any words has target 0 and no copies.  An empty table stays empty.
    """
    rows = sized.withColumn(
        "size_class", F.floor(F.log2(F.col("size") + F.lit(1.0)) * CLASSES_PER_DOUBLING).cast("int")
    ).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "digest", F.lit(seed)), F.lit(BUCKETS)).cast("int"))
    checkpoint_root(sized.sparkSession)
    cells = rows.groupBy("source", "size_class", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    cells = cells.checkpoint()  # small, and read several times
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")))
    offsets = _join_by_name(_running_count(cells).drop("n", "words", "earlier", "inside"), targets, ["source"])

    inside = Window.partitionBy("source", "size_class", "bucket").orderBy("doc_id", "size", "digest")
    placed = _join_by_name(
        rows.withColumn("row", F.row_number().over(inside)), offsets, ["source", "size_class", "bucket"]
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))

    def crossed(place: Column) -> Column:
        return F.floor(place * expected + _chance("source", F.lit(seed)))

    last = F.col("before") + F.col("row")
    return placed.withColumn("copies", crossed(last) - crossed(last - 1)).drop("size_class", "bucket", "before", "row")


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the input's columns.

    A null text has no words; its copies follow the rate of its source like any
    other document's.  Extra columns pass through, whatever their names.
    """
    row = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("digest"),
        F.struct("*").alias("document"),
    )
    taken = with_copies(row, seed).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("digest"))
    return with_copies(sized).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "source",
    )
