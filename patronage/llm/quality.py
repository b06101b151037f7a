"""Quality rules: fixed limits, then resemblance to trusted text.

Words and word pairs are hashed into a fixed number of features.  Two
multinomial distributions over the features are counted: one over trusted
documents, one over the whole corpus.  A document's score is the mean, over its
features, of the log-likelihood ratio of the two.  Trusted documents are also
scored with their own part left out of the first distribution; documents below a
low quantile of these scores are rejected, every time alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.texts import WHITE_SPACE_RUN, let, strip, words

FEATURES = 1 << 14
#: Added to the counts seen and expected in trusted text, so that rare features weigh little.
SMOOTHING = 20.0
#: The trusted distribution is fitted on at most this many labelled documents.
MAX_TRUSTED = 20_000
#: Trusted documents are left out of the fit in so many parts, one after the other.
PARTS = 10
#: Part of the trusted documents that may score below the least score.
REJECTED = 0.01

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept",
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _word_hashes() -> Column:
    return F.transform(words(F.col("text")), lambda w: F.xxhash64(w))


def _features(hashes: Column) -> Column:
    """Feature numbers of the words, then of the pairs of neighbouring words."""
    single = F.transform(hashes, lambda h: h.bitwiseAND(F.lit(FEATURES - 1)).cast("int"))
    pairs = F.transform(
        F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
        lambda h, i: F.xxhash64(F.get(hashes, i), h).bitwiseAND(F.lit(FEATURES - 1)).cast("int"),
    )
    return F.concat(single, pairs)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic; at most ``MAX_TRUSTED``, chosen by hash."""
    good = labels.filter("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED)


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """Log-likelihood ratio of each feature, trusted text against the whole corpus, and the least score to keep.

    Counts cover every document; the driver receives one row per feature.
    The spread of the scores depends on the size of the corpus, so the least
    score is a quantile of what trusted documents score when they are left out.
    Without trusted documents every weight is 0 and no score is too low.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int")
    trusted = F.broadcast(trusted_ids(labels).withColumn("part", part))
    texts = docs.select("doc_id", "text")
    hashed = texts.join(trusted, "doc_id", "left").select("part", _word_hashes().alias("hashes"))
    counts = (
        hashed.select("part", F.explode(_features(F.col("hashes"))).alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("corpus"), F.array(*[F.count_if(F.col("part") == k) for k in range(PARTS)]).alias("target"))
        .collect()
    )
    total = max(1, sum(row.corpus for row in counts))

    def weights(left_out: int | None = None) -> list[float]:
        target = {row.feature: sum(n for k, n in enumerate(row.target) if k != left_out) for row in counts}
        share, found = sum(target.values()) / total, [0.0] * FEATURES
        for row in counts:
            found[row.feature] = math.log((target[row.feature] + SMOOTHING) / (row.corpus * share + SMOOTHING))
        return found

    tables = docs.sparkSession.createDataFrame([(k, weights(k)) for k in range(PARTS)], "part int, weights array<double>")
    unseen = score_quality(texts.join(trusted, "doc_id").join(F.broadcast(tables), "part"), F.col("weights"), -math.inf)
    least = unseen.filter("not base_failed").agg(F.percentile("score", F.lit(REJECTED))).first()[0]
    return weights(), -math.inf if least is None else least


def repeated_words(hashes: Column) -> Column:
    """Number of words inside windows of three words that occur twice or more in the text."""
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )

    def covered(ordered: Column) -> Column:
        def repeated(w: Column, i: Column) -> Column:
            return F.coalesce(
                (w["hash"] == F.get(ordered, i - 1)["hash"]) | (w["hash"] == F.get(ordered, i + 1)["hash"]), F.lit(False)
            )

        places = F.transform(
            F.filter(ordered, repeated), lambda w: F.array(w["place"], w["place"] + 1, w["place"] + 2)
        )
        return F.size(F.array_distinct(F.flatten(places)))

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            let(F.sort_array(placed), covered)
        )

    return let(windows, count).cast("long")


def measures(text: Column, hashes: Column) -> dict[str, Column]:
    """The counts that the fixed limits use."""
    written = F.filter(F.split(text, "\n"), lambda line: strip(line) != "")
    return {
        "n_words": F.size(hashes).cast("long"),
        "word_chars": F.char_length(F.regexp_replace(text, WHITE_SPACE_RUN, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(written, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(hashes),
    }


def _quality(text: Column, hashes: Column, table: Column, least: float) -> Column:
    """All measures of a text with its score and verdict, as one struct."""
    score = let(
        _features(hashes),
        lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda total, n: total + F.get(table, n))
        / F.greatest(F.size(numbers), F.lit(1)),
    )
    measured = F.struct(*[value.alias(name) for name, value in (measures(text, hashes) | {"score": score}).items()])

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        return m.withField("base_failed", failed).withField("kept", ~failed & (m["score"] >= least))

    return let(measured, judged)


def score_quality(docs: DataFrame, weights: list[float] | Column, least: float) -> DataFrame:
    """Add the measures, base_failed, score and kept to documents; those that score below ``least`` are not kept.

    A null or empty text has no words, fails the limits and is not kept.  A text
    with one word is scored by that word alone.  Other columns pass through; a
    column named like a result is replaced.  The weights can be a column of the
    documents.
    """
    table = weights
    if not isinstance(weights, Column):
        table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    # One expression, so that no filter on a result makes Spark compute the hashes again for every word.
    quality = let(_word_hashes(), lambda hashes: _quality(text, hashes, table, least))
    scored = docs.select(F.struct("*").alias("_document"), quality.alias("_quality"))
    others = [name for name in docs.columns if name not in MEASURES]
    return scored.select(*[F.col("_document")[name].alias(name) for name in others], "_quality.*")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their own columns only."""
    row = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return score_quality(row, *fit_quality(docs, labels)).filter("kept").select("document.*")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(docs, *fit_quality(docs, labels)).drop("text")
