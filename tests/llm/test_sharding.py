"""Draws of the communication matrix, and columns whose names clash with those of the shuffle."""

from __future__ import annotations

from math import comb

import numpy as np

from patronage.llm import sharding


def test_large_draws_follow_the_exact_law(monkeypatch):
    monkeypatch.setattr(sharding, "NUMPY_ROWS", 4)
    rng, first, second, n, draws = np.random.default_rng(5), 12, 9, 7, 20_000
    found = np.bincount([sharding.draw_first(rng, first, second, n) for _ in range(draws)], minlength=n + 1) / draws
    exact = [comb(first, k) * comb(second, n - k) / comb(first + second, n) for k in range(n + 1)]
    assert np.abs(found - exact).max() < 0.015


def test_shares_of_trillions_of_rows():
    cells = np.array([3 * 10**12, 1, 0, 2 * 10**12, 10**9], np.int64)
    for n in (0, 1, 10**6, 4 * 10**12, int(cells.sum())):
        share = sharding.draw_share(np.random.default_rng(n), cells, n)
        assert share.sum() == n
        assert ((share >= 0) & (share <= cells)).all()


def test_clashing_columns(spark, tmp_path):
    names = ["block", "row", "cell", "place", "shard", "slot", "document"]
    spark.range(50).selectExpr("id", *(f"id AS {name}" for name in names)).write.parquet(f"{tmp_path}/rows")
    found = sharding.shuffle_into_shards(sharding.read_with_places(spark, f"{tmp_path}/rows"), n_shards=3)
    assert found.columns == ["id", "cell", "place", "document", "shard", "slot"]
    rows = found.collect()
    assert sorted(row.id for row in rows) == list(range(50))
    assert all(row.id == row.cell == row.place == row.document for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [(s, k) for s, n in enumerate((17, 17, 16)) for k in range(n)]
