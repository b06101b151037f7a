"""Small tables of documents with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, source string, secrets string, kept string"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Makes documents from texts, with ids from 0 and extra columns named like results."""

    def make(texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, text, None if n % 5 == 4 else f"s{n % 3}", "x", "y") for n, (i, text) in enumerate(zip(ids, texts, strict=True))]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def stored(spark: SparkSession, tmp_path_factory):
    """Writes tables by name into a new folder, which it returns."""

    def write(**tables: DataFrame) -> str:
        folder = tmp_path_factory.mktemp("tables")
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return write
