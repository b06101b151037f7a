"""RFM scoring and segment naming.

Scores are quintiles: recency and spend are cut at their exact quantiles
(equal values share a score), frequency is cut on the customers' distinct rank
by invoice count with ties broken by customer id.  The two-digit code of
recency and frequency score is named by ordered regular-expression rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.positions import join_small, rank_bin, with_positions
from patronage.operators.quantiles import CoincidingEdges, bin_from_edges, global_edges, grouped_quantile_bins
from patronage.session import checkpoint_root

# Segment rules are configuration; more than this many suggests a wrong table.
MAX_RULES = 1000
SCORE_BINS = 5


def load_rules(rules: DataFrame) -> list[tuple[str, str]]:
    """(pattern, segment) pairs in rule order, read from a small rules table."""
    rows = rules.orderBy("rule_order").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} segment rules")
    return [(r["pattern"], r["segment"]) for r in rows]


def segment_label(code: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Segment of the first rule whose pattern matches the whole code; the code itself if none does."""
    out = None
    for pattern, segment in rules:
        cond = code.rlike(f"^(?:{pattern})$")
        out = F.when(cond, F.lit(segment)) if out is None else out.when(cond, F.lit(segment))
    return code if out is None else out.otherwise(code)


def rfm_code(recency_score: Column, frequency_score: Column) -> Column:
    """Recency digit then frequency digit; spend is left out of the code on purpose."""
    return F.concat(recency_score.cast("string"), frequency_score.cast("string"))


def score_rfm(metrics: DataFrame, rules: Sequence[tuple[str, str]], k: int = SCORE_BINS) -> DataFrame:
    """Add recency, frequency and monetary scores, ``rfm_score`` and ``segment`` to RFM metrics.

    Raises :class:`CoincidingEdges` when recency or spend edges coincide.
    """
    spark = metrics.sparkSession
    checkpoint_root(spark)
    metrics = metrics.checkpoint(eager=True)
    r_edges = global_edges(metrics, "recency", k, what="recency")
    m_edges = global_edges(metrics, "monetary", k, what="monetary")
    ranked = with_positions(metrics, ["frequency", "customer_id"])
    rec = (F.lit(k + 1) - bin_from_edges(F.col("recency"), r_edges)).cast("int")
    freq = rank_bin(F.col("_pos") + 1, F.col("_n"), k)
    mon = bin_from_edges(F.col("monetary"), m_edges)
    scored = ranked.select(
        *[c for c in metrics.columns],
        rec.alias("recency_score"),
        freq.alias("frequency_score"),
        mon.alias("monetary_score"),
    )
    code = rfm_code(F.col("recency_score"), F.col("frequency_score"))
    return scored.withColumn("rfm_score", code).withColumn("segment", segment_label(code, rules))


def score_rfm_by(
    metrics: DataFrame,
    rules: Sequence[tuple[str, str]],
    by: Sequence[str],
    *,
    k: int = SCORE_BINS,
    min_customers: int = SCORE_BINS,
) -> tuple[DataFrame, DataFrame]:
    """RFM scores computed inside each ``by`` group (edges and ranks per group).

    Returns the scored customers and a report of the groups left out with the reason:
    too few customers, or coinciding edges.
    """
    by = list(by)
    spark = metrics.sparkSession
    checkpoint_root(spark)
    metrics = metrics.checkpoint(eager=True)
    sizes = metrics.groupBy(*by).agg(F.count(F.lit(1)).alias("customers"))
    small = sizes.filter(F.col("customers") < min_customers).select(
        *by, F.concat(F.lit("fewer than "), F.lit(str(min_customers)), F.lit(" customers")).alias("reason")
    )
    eligible = join_small(metrics, sizes.filter(F.col("customers") >= min_customers).select(*by), by)
    rec, rec_dropped = grouped_quantile_bins(eligible, "recency", k, by, name="_rbin")
    both, mon_dropped = grouped_quantile_bins(rec, "monetary", k, by, name="monetary_score")
    ranked = with_positions(both, ["frequency", "customer_id"], by=by)
    scored = ranked.select(
        *[c for c in metrics.columns],
        (F.lit(k + 1) - F.col("_rbin")).cast("int").alias("recency_score"),
        rank_bin(F.col("_pos") + 1, F.col("_n"), k).alias("frequency_score"),
        "monetary_score",
    )
    code = rfm_code(F.col("recency_score"), F.col("frequency_score"))
    scored = scored.withColumn("rfm_score", code).withColumn("segment", segment_label(code, rules))
    report = small.unionByName(rec_dropped.withColumn("reason", F.lit("coinciding recency edges"))).unionByName(
        mon_dropped.withColumn("reason", F.lit("coinciding monetary edges"))
    )
    return scored, report


def segment_stats(segmented: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and spend per segment."""
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("recency_mean"),
        F.avg("frequency").alias("frequency_mean"),
        F.avg("monetary").alias("monetary_mean"),
    )


__all__ = [
    "CoincidingEdges",
    "load_rules",
    "rfm_code",
    "score_rfm",
    "score_rfm_by",
    "segment_label",
    "segment_stats",
]
