"""CSV exports of customer id lists for campaign tools.

Layout of an export: a header whose first field is empty and whose second names
the list (``<label>_id``), then one line per customer with its zero-based
position and its id, CRLF line endings.  The file is written under a staging
folder created for this run and then moved into place, so a reader never sees
a half-written export under the final name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.session import delete_own, list_files, path_exists, rename, write_text

LINE_SEP = "\r\n"


def write_id_list(df: DataFrame, folder: str, label: str, *, file_name: str | None = None) -> str:
    """Write ``position`` and ``customer_id`` rows (sorted by position) as one CSV named
    ``<label>.csv`` in ``folder``, replacing an earlier export of the same name.  Returns its path."""
    spark = df.sparkSession
    folder = folder.rstrip("/")
    target = f"{folder}/{file_name or label + '.csv'}"
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    out = df.select(
        F.col("position").cast("bigint").alias(""), F.col("customer_id").cast("bigint").alias(f"{label}_id")
    ).orderBy("")
    (
        out.coalesce(1)
        .write.option("header", True)
        .option("lineSep", LINE_SEP)
        .option("emptyValue", "")
        .csv(staging)
    )
    parts = list_files(spark, staging, ".csv")
    header = f",{label}_id{LINE_SEP}"
    if not parts:
        write_text(spark, f"{staging}/header-only.csv", header)
        parts = [f"{staging}/header-only.csv"]
    if path_exists(spark, target):
        delete_own(spark, target)
    rename(spark, parts[0], target)
    delete_own(spark, staging)
    return target


def read_id_list(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Read an id-list export back: ``position`` and ``customer_id`` (ids written as ``12352.0`` are accepted)."""
    raw = spark.read.option("header", True).schema(f"position bigint, {label}_id string").csv(path)
    ident = F.regexp_replace(F.trim(F.col(f"{label}_id")), r"\.0+$", "").cast("bigint")
    return raw.select("position", ident.alias("customer_id"))
