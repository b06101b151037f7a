"""Column helpers for whole texts that run inside the JVM.

White space here is the space and the characters U+0009 to U+000D; a word is a
longest run of other characters.  A null text counts as an empty one.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other letter stays as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """The words of a text in order; an empty array when it has none."""
    stripped = strip(F.coalesce(text, F.lit("")))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, WHITE_SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def running_total(numbers: Column) -> Column:
    """Inclusive prefix sums of an array of longs.

    Each step adds the value ``distance`` places earlier and doubles the
    distance, so an array of n numbers takes n log n additions.
    """
    distances = F.filter(F.array(*[F.lit(1 << k) for k in range(30)]), lambda d: d < F.size(numbers))
    return F.aggregate(
        distances,
        numbers,
        lambda sums, d: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - d), F.lit(0).cast("long"))),
    )
