"""Boolean trigram queries derived from regular expressions.

A query is a list of clauses.  A text can only match the expression when every
clause holds; a clause holds when all trigrams of one of its alternatives occur
in the text, letter case aside.  An expression without mandatory trigrams gives
an empty query: every text has to be scanned.
"""

from __future__ import annotations

import re

#: Largest number of literal strings followed side by side, and largest character class spelled out.
MAX_STRINGS = 64
MAX_CLASS = 4

Clause = list[frozenset[str]]


def trigrams(text: str) -> frozenset[str]:
    lowered = text.lower()
    return frozenset(lowered[i : i + 3] for i in range(len(lowered) - 2))


def _spelled(items) -> set[str] | None:
    """Every string that a parsed expression matches, or None when there are too many."""
    strings = {""}
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            choices = {chr(arg)}
        elif name == "IN" and len(arg) <= MAX_CLASS and all(str(kind) == "LITERAL" for kind, _ in arg):
            choices = {chr(code) for _, code in arg}
        elif name == "SUBPATTERN":
            choices = _spelled(arg[3])
        elif name == "BRANCH":
            branches = [_spelled(branch) for branch in arg[1]]
            choices = None if None in branches else set().union(*branches)
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and arg[:2] == (0, 1):
            choices = _spelled(arg[2])
            choices = None if choices is None else choices | {""}
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            continue
        else:
            return None
        if choices is None or len(strings) * len(choices) > MAX_STRINGS:
            return None
        strings = {a + b for a in strings for b in choices}
    return strings


def trigram_query(pattern: str) -> list[Clause]:
    """The mandatory trigrams of a pattern as clauses of alternatives."""
    clauses: list[Clause] = []
    run: list = []

    def close_run() -> None:
        strings = _spelled(run) or {""}
        run.clear()
        if all(len(s) >= 3 for s in strings):
            sets = {trigrams(s) for s in strings}
            clauses.append(sorted((a for a in sets if not any(b < a for b in sets)), key=sorted))

    for item in re._parser.parse(pattern):
        if _spelled([*run, item]) is None:
            close_run()
        if _spelled([item]) is not None:
            run.append(item)
    close_run()
    return clauses
