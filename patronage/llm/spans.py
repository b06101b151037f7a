"""Finding and reporting character spans of patterns, inside the JVM.

Positions count code points from 0; the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.llm.texts import let, running_total

MATCHES = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"


def matches(text: Column, pattern: str, context: int = 40) -> Column:
    """Leftmost non-overlapping matches with their places and the text around them.

    ``before`` and ``after`` hold up to ``context`` characters, never reaching
    into the neighbouring match.  The pattern must not match the empty string.
    """

    def located(hits: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: placed(hits, gaps))

    def placed(hits: Column, gaps: Column) -> Column:
        steps = F.transform(hits, lambda hit, i: (F.char_length(gaps[i]) + F.char_length(hit)).cast("long"))
        return let(
            running_total(steps),
            lambda ends: F.transform(
                hits,
                lambda hit, i: F.struct(
                    (ends[i] - F.char_length(hit)).alias("start"),
                    ends[i].alias("end"),
                    hit.alias("value"),
                    F.right(gaps[i], F.lit(context)).alias("before"),
                    F.left(gaps[i + 1], F.lit(context)).alias("after"),
                ),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda hits: F.when(F.size(hits) == 0, F.array().cast(MATCHES)).otherwise(located(hits).cast(MATCHES)),
    )


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined by start, then by rank of the kind.

    Takes an array of structs (start, rank, end, kind, ...).
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(
        F.transform(
            ordered,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
