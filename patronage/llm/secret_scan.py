"""Leaked credentials in texts, found through a trigram inverted index.

Every rule's pattern gives a Boolean trigram query.  The index holds one
posting (trigram, text) for each trigram that some rule needs.  Intersecting
the postings names the texts in which a rule can match; only those are read
again and searched with the pattern.  Rules without mandatory trigrams search
every text.

A text is identified by its id together with a hash of its content, so
repeated ids and null ids are handled like any others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.spans import count_kind, join_spans, matches
from patronage.llm.texts import let
from patronage.llm.trigram_query import trigram_query

SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; ``group`` must hold at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
        1,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]++", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}+"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++"),
    SecretRule("repository_token", r"gh[opsu]_[A-Za-z0-9]++", 0, 40),
    SecretRule("url_login", r"://[^\x20/:@\x09-\x0D]++:[^\x20/:@\x09-\x0D]++@", 0, 8),
)
BASE_KINDS = ("assign", "access", "hex")


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Matches of one rule that are long enough, as structs (start, rank, end, kind)."""
    long_enough = F.filter(
        matches(text, rule.pattern, context=0),
        lambda m: F.char_length(F.regexp_extract(m["value"], rule.pattern, rule.group)) >= rule.min_length,
    )
    return F.transform(
        long_enough,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(rank).alias("rank"),
            m["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    ).cast(SPANS)


def trigram_postings(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One row (trigram, key) for each trigram of the vocabulary that a text holds."""
    held = let(
        F.lower("text"),
        lambda lowered: F.filter(F.array(*[F.lit(t) for t in vocabulary]), lambda t: F.contains(lowered, t)),
    )
    return texts.select("key", F.explode(held).alias("trigram"))


def candidates(spark: SparkSession, texts: DataFrame, queries: dict[int, list]) -> DataFrame:
    """Texts (key, ranks) in which the indexed rules can match, from intersected postings."""
    terms = [
        (rank, clause, alternative, trigram, len(needed), len(query))
        for rank, query in queries.items()
        for clause, alternatives in enumerate(query)
        for alternative, needed in enumerate(alternatives)
        for trigram in sorted(needed)
    ]
    columns = "rank int, clause int, alternative int, trigram string, n_terms int, n_clauses int"
    postings = trigram_postings(texts, sorted({term[3] for term in terms})).distinct()
    return (
        postings.join(F.broadcast(spark.createDataFrame(terms, columns)), "trigram")
        .groupBy("key", "rank", "clause", "alternative", "n_terms", "n_clauses")
        .count()
        .filter("count = n_terms")
        .groupBy("key", "rank", "n_clauses")
        .agg(F.count_distinct("clause").alias("held"))
        .filter("held = n_clauses")
        .groupBy("key")
        .agg(F.collect_set("rank").alias("ranks"))
    )


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Spans of secrets for every row of (doc_id, text): doc_id and ``secrets``.

    A null text counts as empty and has no spans.  Repeated rows each get
    their result; other columns are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    queries = {rank: trigram_query(rule.pattern) for rank, rule in enumerate(rules)}
    indexed = {rank: query for rank, query in queries.items() if query}

    scanned = [rule_spans(F.col("text"), rules[rank], rank) for rank in queries if rank not in indexed]
    everywhere = texts.select("doc_id", "key", F.concat(F.array().cast(SPANS), *scanned).alias("scanned"))
    if not indexed:
        return everywhere.select("doc_id", F.col("scanned").alias("secrets"))

    can_match = candidates(docs.sparkSession, texts, indexed)
    same_text = F.col("t.key").eqNullSafe(F.col("c.key"))
    verified = [
        F.when(F.array_contains("ranks", rank), rule_spans(F.col("text"), rules[rank], rank)).otherwise(
            F.array().cast(SPANS)
        )
        for rank in indexed
    ]
    found = (
        texts.alias("t")
        .join(can_match.alias("c"), same_text)
        .select("t.key", F.concat(*verified).alias("verified"))
        .filter(F.size("verified") > 0)
        .dropDuplicates(["key"])
    )
    return (
        everywhere.alias("e")
        .join(found.alias("f"), F.col("e.key").eqNullSafe(F.col("f.key")), "left")
        .select("doc_id", F.concat("scanned", F.coalesce("verified", F.array().cast(SPANS))).alias("secrets"))
    )


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(join_spans(base), 256).alias("base_sha256"),
        join_spans(spans).alias("spans"),
    )
