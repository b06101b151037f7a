"""Personal data in texts: patterns propose, checksums confirm, context words decide.

A pattern proposes spans.  A validator (Luhn for card numbers, mod 97 for bank
accounts, value ranges for addresses) drops false ones.  Each remaining span
has a base score, raised when one of the kind's context words stands nearby; a
span is reported when its score reaches ``MIN_SCORE``.

Everything is a column expression, so a scan of the texts is a single pass
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.spans import count_kind, join_spans, matches

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.35


@dataclass(frozen=True)
class Rule:
    """How one kind of personal data is found, checked and scored."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _any(value: Column) -> Column:
    return F.lit(True)


def valid_address(value: Column) -> Column:
    """Every dotted part is at most 255, leading zeros aside."""
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
    )


def valid_card(value: Column) -> Column:
    digits = digits_of(value)
    return F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def valid_phone(value: Column) -> Column:
    return F.char_length(digits_of(value)).between(10, 15)


def valid_account(value: Column) -> Column:
    """International bank account number: the rearranged number is 1 modulo 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, rest * 10 + (code - 48)).otherwise(rest * 100 + (code - 55)) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


#: Runs are matched once, from their first character or from the end of the
#: previous match, so a long run without a match costs linear time.
RULES = (
    Rule(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _any,
        0.8,
        r"(?i)\b(e-?mail|contact|write|kontakt|correo)\b",
    ),
    Rule(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        valid_address,
        0.6,
        r"(?i)\b(ip|host|server|address)\b",
    ),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", valid_card, 0.7, r"(?i)\b(card|visa|mastercard|karte|carte|tarjeta)\b"),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", valid_phone, 0.6, r"(?i)\b(phone|tel|call|mobile|fax)\b"),
    Rule(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        valid_account,
        0.9,
        r"(?i)\b(iban|account|konto|compte|cuenta)\b",
    ),
    Rule(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        _any,
        0.3,
        r"(?i)\b(ssn|social security|tax id)\b",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def find_rule(text: Column, rule: Rule, rank: int) -> Column:
    """Confirmed spans of one rule as structs (start, rank, end, kind, score)."""
    valid = F.filter(matches(text, rule.pattern), lambda m: rule.valid(m["value"]))

    def scored(m: Column) -> Column:
        near = m["before"].rlike(rule.context) | m["after"].rlike(rule.context)
        score = F.lit(rule.score) + F.when(near, F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))
        return F.struct(
            m["start"].alias("start"),
            F.lit(rank).alias("rank"),
            m["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.least(score, F.lit(1.0)).alias("score"),
        )

    return F.filter(F.transform(valid, scored), lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Add an array of spans (start, rank, end, kind, score), ordered by start and kind.

    A null or empty text has no spans.  Other columns and repeated rows pass
    through unchanged; a column already named as ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [find_rule(whole, rule, rank) for rank, rule in enumerate(RULES)]
    return docs.withColumn(into, F.array_sort(F.concat(*found)))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(join_spans(base), 256).alias("base_sha256"),
        join_spans(spans).alias("spans"),
    )
