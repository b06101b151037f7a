"""Equal-count calibration groups against a brute-force pandas version, and the decile job's totals."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.operators.scoring import calibration_groups
from patronage.plans import fitting
from patronage.sources.tables import read_invoice_lines

SCHEMA = "customer_id bigint, expected_holdout double, actual_holdout bigint"


def brute_force(rows, k):
    df = pd.DataFrame(rows, columns=["customer_id", "expected_holdout", "actual_holdout"])
    df["_null"] = df["expected_holdout"].notna()
    df = df.sort_values(["_null", "expected_holdout", "customer_id"], na_position="first").reset_index(drop=True)
    n = len(df)
    df["decile"] = [math.floor(i * k / n) + 1 for i in range(n)]
    out = {}
    for g, part in df.groupby("decile"):
        pred = part["expected_holdout"].dropna()
        out[int(g)] = (
            len(part),
            pred.min() if len(pred) else None,
            pred.max() if len(pred) else None,
            pred.mean() if len(pred) else None,
            float(part["actual_holdout"].mean()),
            float(pred.sum()) if len(pred) else None,
            int(part["actual_holdout"].sum()),
        )
    return out


def _rows(df):
    return {r["decile"]: tuple(r)[1:] for r in df.collect()}


def _same(got, expected):
    assert set(got) == set(expected)
    for g in expected:
        for a, b in zip(got[g], expected[g]):
            if a is None or b is None:
                assert a is None and b is None, (g, got[g], expected[g])
            else:
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (g, got[g], expected[g])


@pytest.mark.parametrize("k", [1, 3, 10, 25])
def test_groups_match_brute_force(spark, k):
    # Ties in the prediction, a missing prediction, zero purchases and uneven group sizes.
    rows = [(i, float((i * 7) % 5) / 2.0, (i * 3) % 4) for i in range(1, 23)]
    rows += [(100, None, 2), (101, 1.0, 0), (102, 1.0, 5)]
    got = _rows(calibration_groups(spark.createDataFrame(rows, SCHEMA), "expected_holdout", "actual_holdout", "customer_id", k))
    _same(got, brute_force(rows, k))


def test_fewer_rows_than_groups(spark):
    rows = [(1, 0.5, 1), (2, 0.25, 0), (3, 0.5, 3)]
    got = _rows(calibration_groups(spark.createDataFrame(rows, SCHEMA), "expected_holdout", "actual_holdout", "customer_id", 10))
    _same(got, brute_force(rows, 10))
    assert sorted(got) == [1, 4, 7]


def test_decile_job_keeps_every_customer(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    validation, _ = fitting.holdout_validation(
        read_invoice_lines(spark, data_dir), fitting.HOLDOUT_START, fitting.HOLDOUT_WEEKS
    )
    totals = validation.agg(F.count(F.lit(1)), F.sum("expected_holdout"), F.sum("actual_holdout")).collect()[0]
    deciles = fitting.clv_calibration_by_decile_job(spark, data_dir).orderBy("decile").collect()
    assert [r["decile"] for r in deciles] == list(range(1, 11))
    assert sum(r["customers"] for r in deciles) == totals[0]
    assert max(r["customers"] for r in deciles) - min(r["customers"] for r in deciles) <= 1
    assert math.isclose(sum(r["expected_holdout_total"] for r in deciles), totals[1], rel_tol=1e-9)
    assert sum(r["actual_holdout_total"] for r in deciles) == totals[2]
    for lower, upper in zip(deciles, deciles[1:]):
        assert lower["expected_holdout_max"] <= upper["expected_holdout_min"]
