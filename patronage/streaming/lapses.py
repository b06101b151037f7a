"""Customers who stay away, reported while lines stream in.

A customer lapses when no purchase follows within the gap.  The state of a
customer is the list of their active spells, purchases no more than the gap
apart, so it grows with lapses and not with purchases.  A timer reports the
lapse without waiting for another line.  A late line may join two spells: the
report between them is then withdrawn.

The clock is the latest time at which a line was loaded.  It only decides when a
lapse is reported: lines that arrive out of order count like any other.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from patronage.functions.lines import is_cancelled, is_complete, micros_between, ts_literal

GAP = dt.timedelta(days=90)
CHANGES = "customer_id bigint, last_purchase_at bigint, returned_at bigint, withdrawn boolean, version bigint"
STATE = "customers array<bigint>, starts array<array<bigint>>, ends array<array<bigint>>, reported array<boolean>, versions array<bigint>"
#: Groups of customers that share a state.  Calling Python costs far more than following a customer,
#: so calls must not grow with customers.  A checkpoint only fits the number it was made with.
GROUPS = 1024


def add_purchase(starts: list[int], ends: list[int], at: int, gap: int) -> None:
    """Put a purchase into the sorted spells, joining those that it connects."""
    i = bisect_left(ends, at - gap)
    if i == len(ends) or starts[i] > at + gap:
        starts.insert(i, at)
        ends.insert(i, at)
        return
    starts[i], ends[i] = min(starts[i], at), max(ends[i], at)
    if i + 1 < len(starts) and starts[i + 1] - ends[i] <= gap:
        ends[i] = ends.pop(i + 1)
        starts.pop(i + 1)


def lapses(starts: list[int], ends: list[int], last_too: bool) -> dict[int, int | None]:
    """End of each spell with the start of the next; the last spell has none and may not have ended yet."""
    found = dict(zip(ends, starts[1:], strict=False))
    return found | {ends[-1]: None} if last_too and ends else found


def _follow(gap: int):
    """Per group of customers: the reports that new purchases or the timer change."""

    def follow(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {customer: spells for customer, *spells in zip(*state.get, strict=True)} if state.exists else {}
        bought: dict[int, list[int]] = {}
        for batch in batches if not state.hasTimedOut else ():
            purchases = batch[["customer_id", "at"]].drop_duplicates()
            for customer, at in zip(purchases["customer_id"].tolist(), purchases["at"].tolist(), strict=True):
                bought.setdefault(customer, []).append(at)
        clock = 1000 * state.getCurrentWatermarkMs()
        due = {customer for customer, (_, ends, reported, _) in known.items() if not reported and ends[-1] + gap < clock}
        rows = []
        for customer in due | bought.keys():
            starts, ends, reported, version = known.get(customer, ([], [], False, 0))
            starts, ends = list(starts), list(ends)
            before = lapses(starts, ends, reported)
            for at in bought.get(customer, ()):
                add_purchase(starts, ends, at, gap)
            reported = ends[-1] + gap < clock
            after = lapses(starts, ends, reported)
            version += 1
            known[customer] = [starts, ends, reported, version]
            rows += [(customer, p, back, False, version) for p, back in after.items() if (p, back) not in before.items()]
            rows += [(customer, p, None, True, version) for p in before if p not in after]
        state.update((list(known), *map(list, zip(*known.values(), strict=True))))
        waiting = [ends[-1] for _, ends, reported, _ in known.values() if not reported]
        if waiting:
            state.setTimeoutTimestamp((min(waiting) + gap) // 1000 + 1)
        if rows:
            names = ["customer_id", "last_purchase_at", "returned_at", "withdrawn", "version"]
            yield pd.DataFrame(rows, columns=names).astype({"returned_at": "Int64"})

    return follow


def lapse_stream(lines: DataFrame, path: str, checkpoint: str, gap: dt.timedelta = GAP) -> StreamingQuery:
    """Append every report, correction and withdrawal to the table at ``path``, each once.

    Runs until the lines present now are processed.  Any line moves the clock, a purchase or not.
    """
    epoch = ts_literal("1970-01-01 00:00:00")
    clock = F.timestamp_micros(micros_between(epoch, F.col("loaded_at")))
    purchase = is_complete() & ~is_cancelled() & (F.col("quantity") > 0)
    at = micros_between(epoch, F.col("invoice_date"))
    nothing = F.lit(None).cast("bigint")
    # Every line moves the clock in a row of its own.  Purchases have no time on the clock, as
    # Spark would drop those behind it.
    tick = F.struct(nothing.alias("customer_id"), nothing.alias("at"), clock.alias("clock"))
    bought = F.struct("customer_id", at.alias("at"), F.lit(None).cast("timestamp").alias("clock"))
    timed = lines.select(F.explode(F.when(purchase, F.array(tick, bought)).otherwise(F.array(tick))).alias("row")).select("row.*")
    purchases = timed.withWatermark("clock", "0 seconds").filter("clock IS NULL")
    grouped = purchases.withColumn("group", F.pmod(F.xxhash64("customer_id"), F.lit(GROUPS)))
    changes = grouped.groupBy("group").applyInPandasWithState(
        _follow(gap // dt.timedelta(microseconds=1)), CHANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return (
        changes.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def current_lapses(changes: DataFrame, as_of: str, gap: dt.timedelta = GAP) -> DataFrame:
    """Lapses up to ``as_of`` that stand after all changes, with the customer's return where there is one."""

    def time(name: str):
        return F.timestamp_add("MICROSECOND", F.col(name), ts_literal("1970-01-01 00:00:00"))

    latest = changes.groupBy("customer_id", "last_purchase_at").agg(
        F.max_by(F.struct("returned_at", "withdrawn"), "version").alias("now")
    )
    lapsed_at = time("last_purchase_at") + F.lit(gap)
    return (
        latest.filter("NOT now.withdrawn")
        .select("customer_id", "last_purchase_at", "now.returned_at")
        .select(
            "customer_id",
            time("last_purchase_at").alias("last_purchase_at"),
            lapsed_at.alias("lapsed_at"),
            time("returned_at").alias("returned_at"),
        )
        .filter(F.col("lapsed_at") <= ts_literal(as_of))
    )
