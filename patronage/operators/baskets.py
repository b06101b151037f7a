"""Products bought together: frequent pairs and the recommendations drawn from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.cleaning import lifetime_lines
from patronage.session import checkpoint_root

#: A pair counts when at least one in so many invoices holds it.
ONE_IN = 1000
#: Products of one invoice that are paired at once.
BLOCK = 64


def product_lines(lines: DataFrame) -> DataFrame:
    """Purchase lines of products: complete, not cancelled, positive quantity, and a stock code
    that starts with a digit (other codes are services)."""
    return lifetime_lines(lines, None).filter(F.col("stock_code").rlike("^[0-9]"))


def pairs_on_invoices(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """How many invoices hold both products, for every pair ``a`` < ``b`` that occurs.

    ``items`` are distinct (invoice, stock_code) rows.  The products of a large invoice are dealt
    to blocks, and each two blocks are paired as a row of their own.
    """
    sizes = items.groupBy("invoice").count().filter(F.col("count") > block)
    parts = sizes.select("invoice", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    placed = items.join(parts, "invoice", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.hash("stock_code"), F.col("parts"))
    dealt = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    grouped = dealt.groupBy(
        "invoice", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("stock_code"))).alias("left"),
        F.collect_list(F.when(F.col("own") > F.col("other"), F.col("stock_code"))).alias("right"),
    )
    partners = F.when(F.col("low") == F.col("high"), F.col("left")).otherwise(F.col("right"))
    found = F.flatten(
        F.transform(
            "left",
            lambda x: F.transform(
                F.filter("partners", lambda y: (F.col("low") < F.col("high")) | (x < y)),
                lambda y: F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")),
            ),
        )
    )
    pairs = grouped.withColumn("partners", partners).select(F.explode(found).alias("pair"))
    return pairs.groupBy("pair.a", "pair.b").agg(F.count("*").alias("invoices_both"))


def product_affinity(lines: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Ordered pairs of products that at least one in ``one_in`` invoices holds together.

    ``support`` is the share of invoices with both, ``confidence`` the share among those with the
    first product, and ``lift`` how many times more often than by chance both occur.  Products too
    rare for any such pair are dropped before pairs are formed; those left are at most
    ``one_in`` times the mean number of products on an invoice, however many lines there are.
    """
    checkpoint_root(lines.sparkSession)
    items = product_lines(lines).select("invoice", "stock_code").distinct().checkpoint()
    n = items.select("invoice").distinct().count()
    frequent = items.groupBy("stock_code").agg(F.count("*").alias("held")).filter(F.col("held") * one_in >= n).checkpoint()
    pairs = pairs_on_invoices(items.join(frequent.select("stock_code"), "stock_code"))
    pairs = pairs.filter(F.col("invoices_both") * one_in >= n)
    both_ways = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("stock_code"), F.col("b").alias("other_stock_code")),
                F.struct(F.col("b").alias("stock_code"), F.col("a").alias("other_stock_code")),
            )
        ).alias("pair"),
        "invoices_both",
    ).select("pair.*", "invoices_both")
    others = frequent.toDF("other_stock_code", "other_held")
    both = F.col("invoices_both").cast("double")
    return both_ways.join(frequent, "stock_code").join(others, "other_stock_code").select(
        "stock_code",
        "other_stock_code",
        "invoices_both",
        (both / n).alias("support"),
        (both / F.col("held")).alias("confidence"),
        (both * n / (F.col("held").cast("double") * F.col("other_held"))).alias("lift"),
    )


def _best_partners(ranked, count: int):
    """Task: the first ``count`` pairs of each customer that lead to different products they don't own."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ranked.value
        codes = pc.unique(pa.chunked_array([*pairs["stock_code"].chunks, *pairs["other_stock_code"].chunks], pa.string()))
        product, partner = (pc.index_in(pairs[name], codes).to_numpy() for name in ("stock_code", "other_stock_code"))
        by_product = np.argsort(product, kind="stable")
        starts = np.searchsorted(product[by_product], np.arange(len(codes) + 1))
        owned = np.zeros(len(codes), bool)
        for batch in batches:
            lists, customers, ranks, places = batch.column("owned"), [], [], []
            known = pc.index_in(lists.flatten(), codes).fill_null(-1).to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            for row, items in enumerate(np.split(known, ends[:-1])):
                items = items[items >= 0]
                if not len(items):
                    continue
                owned[items] = True
                found = np.concatenate([by_product[starts[i] : min(starts[i + 1], starts[i] + len(items) + count)] for i in items])
                best: dict[int, int] = {}
                for place in np.sort(found[~owned[partner[found]]]):
                    best.setdefault(partner[place], place)
                    if len(best) == count:
                        break
                owned[items] = False
                customers += [row] * len(best)
                ranks += range(1, len(best) + 1)
                places += best.values()
            chosen = pairs.take(pa.array(places, pa.int64())).combine_chunks()
            columns = [chosen[name].combine_chunks() for name in ("other_stock_code", "confidence", "stock_code")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("customer_id").take(pa.array(customers, pa.int64())), pa.array(ranks, pa.int32()), *columns],
                ["customer_id", "rank", "stock_code", "score", "because_of"],
            )

    return choose


def recommend(bought: DataFrame, pairs: DataFrame, count: int = 5) -> DataFrame:
    """Up to ``count`` products per customer that sell together with what they bought.

    ``bought`` has (customer_id, stock_code) rows and ``pairs`` those of ``product_affinity``.  A
    product scores its highest confidence among those the customer bought; ``because_of`` is the
    product that gives it.  Ties go by ascending code, and products once bought are left out.

    Every task gets the pairs, best first: there are only so many that one in a thousand invoices
    can hold, however many lines there are.  So a customer's candidates, which grow with the square
    of what they own, never leave the task.  Of a product's partners, only as many can be recommended
    as the customer owns products, plus ``count``: if more came before one, ``count`` of them would
    be new and better.
    """
    ranked = pairs.select("stock_code", "other_stock_code", "confidence").toArrow()
    ranked = ranked.sort_by([("confidence", "descending"), ("other_stock_code", "ascending"), ("stock_code", "ascending")])
    owned = bought.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.collect_set("stock_code").alias("owned"))
    schema = T.StructType(
        [
            owned.schema["customer_id"],
            T.StructField("rank", T.IntegerType()),
            T.StructField("stock_code", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("because_of", T.StringType()),
        ]
    )
    return owned.mapInArrow(_best_partners(bought.sparkSession.sparkContext.broadcast(ranked), count), schema)
