"""Rows set apart by a table of keys before anything wide is shuffled.

The keys are hashed into a bit set of bounded size, which every task gets.  Rows
whose bit is not set have none of the keys.  The others may have one, so an exact
join or grouping follows; it then moves few rows instead of the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key, as long as the whole set stays within 16 MB.
BITS_PER_KEY, MOST_BITS = 16, 1 << 27
#: Bits in one row of Spark's bitmap functions.
BITMAP_BITS = 1 << 15


def mark_possible(rows: DataFrame, columns: Sequence[str], keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``, which is false only where no row of ``keys`` has equal ``columns``.

    Nulls are equal.  ``keys`` is read twice, so it should be stored.
    """
    wanted = max(BITMAP_BITS, BITS_PER_KEY * keys.count())
    slot = F.pmod(F.xxhash64(*columns), F.lit(min(MOST_BITS, 1 << (wanted - 1).bit_length()))) + 1
    bits = (
        keys.select(F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot).alias("_bit"))
        .repartition("_bucket")
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket", "left")
    return marked.select(*[F.col(f"`{column}`") for column in rows.columns], is_set.alias(name))
