"""Publishing result tables: to files with an atomic switch, or to a relational database.

File tables live under ``<root>/<name>/``: every publish writes a complete new
version folder, and only after Spark has committed it does a small numbered
manifest name it, written aside and renamed into place.  Readers follow the
manifest with the highest number.  None is deleted, so a publish that is stopped
at any point leaves the previous version visible and nothing partial.

Database tables go through Spark's JDBC source; connection settings (URL,
user, password, driver) always come from the caller.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from patronage.session import list_dir, path_exists, read_text, rename, write_text

MANIFEST = "_manifest-"


def publish_table(df: DataFrame, root: str, name: str) -> str:
    """Replace the published table ``name`` under ``root`` with ``df``; returns the new version path."""
    spark = df.sparkSession
    base = f"{root.rstrip('/')}/{name}"
    version = f"{base}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    switch_pointer(spark, base, version)
    return version


def switch_pointer(spark: SparkSession, base: str, text: str) -> None:
    """Make ``text`` the current manifest of ``base``: written aside, then renamed to the next number."""
    staged = f"{base}/_staged-{uuid.uuid4().hex}"
    write_text(spark, staged, text)
    numbers = _manifest_numbers(spark, base)
    target = f"{base}/{MANIFEST}{(numbers[-1] if numbers else 0) + 1:012d}"
    if path_exists(spark, target) or not rename(spark, staged, target):
        raise OSError(f"could not switch {base} to its new version")


def _manifest_numbers(spark: SparkSession, base: str) -> list[int]:
    return sorted(int(name.removeprefix(MANIFEST)) for name in list_dir(spark, base) if name.startswith(MANIFEST))


def current_pointer(spark: SparkSession, base: str) -> str | None:
    """Text of the highest manifest of ``base``, or None before the first switch."""
    numbers = _manifest_numbers(spark, base)
    return read_text(spark, f"{base}/{MANIFEST}{numbers[-1]:012d}").strip() if numbers else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    version = current_pointer(spark, f"{root.rstrip('/')}/{name}")
    if version is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    return spark.read.parquet(version)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str], *, num_partitions: int | None = None) -> None:
    """Replace a database table with ``df`` (drop and recreate), writing partitions in parallel."""
    out = df.repartition(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode="overwrite", properties=dict(properties))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a database table, split into ``num_partitions`` parallel range queries on a numeric column.

    Rows whose partition column is null or outside the bounds still arrive: the first
    and last ranges are open-ended and nulls go to the first, so every row is read once.
    """
    props = dict(properties)
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props)
            .collect()[0]
        )
        lower_bound, upper_bound = bounds["lo"] or 0, bounds["hi"] or 0
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lower_bound),
        upperBound=int(upper_bound) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
