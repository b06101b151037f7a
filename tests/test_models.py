"""Purchase and spend model scoring and fitting."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.functions.clv import clv_curve_np, expected_purchases_np, order_value_np
from patronage.functions.special import digamma, log_gamma
from patronage.operators import models, scoring
from patronage.operators.customers import lifetime_summary
from patronage.sources.tables import read_invoice_lines

# Published parameter estimates used as fixed test values.
PURCHASE = dict(r=0.243, alpha=4.414, a=0.793, b=2.426)
SPEND = dict(p=6.25, q=3.74, gamma=15.44)

# (x, t_x, T, t, E(t)) computed independently in high precision.
EXPECTED = [
    (2, 30.43, 38.86, 1, 0.0374479697),
    (2, 30.43, 38.86, 4, 0.1473344301),
    (2, 30.43, 38.86, 39, 1.2260281748),
    (0, 0, 38.86, 39, 0.1950980520),
    (2, 0, 0.3, 52.14, 7.5995354844),
    (200, 53, 53.2, 52.14, 137.2583456598),
    (2000, 53, 53, 52.14, 1382.5739370979),
]


@pytest.mark.parametrize("x,t_x,T_,t,value", EXPECTED)
def test_expected_purchases(x, t_x, T_, t, value):
    got = float(expected_purchases_np(t, x, t_x, T_, *PURCHASE.values()))
    assert got == pytest.approx(value, rel=1e-8)


def test_order_value_and_lifetime_value():
    v = float(order_value_np(2, 100, *SPEND.values()))
    assert v == pytest.approx(88.353018, rel=1e-7)
    curve = clv_curve_np(
        np.array([2.0]), np.array([30.43]), np.array([38.86]), *[np.array([p]) for p in PURCHASE.values()],
        np.array([v]), 12, 4.345, 0.01,
    )[0]
    assert [curve[0], curve[5], curve[11]] == pytest.approx([13.974137, 73.797823, 129.999129], rel=1e-6)


def test_spark_scoring_matches_kernel(spark):
    summary = spark.createDataFrame([(1, 30.43, 38.86, 2, 100.0), (2, 0.0, 38.86, 1, 50.0)], "customer_id long, recency double, tenure double, frequency long, monetary double")
    params = [dict(param_set="paper", **PURCHASE, **SPEND)]
    e = {r["customer_id"]: r for r in scoring.expected_purchases(summary, params).collect()}
    assert e[1]["expected_purc_1_week"] == pytest.approx(0.0374479697, rel=1e-8)
    assert e[1]["expected_purc_1_month"] == pytest.approx(0.1473344301, rel=1e-8)
    clv = {r["customer_id"]: r for r in scoring.lifetime_values(summary, params).collect()}
    assert clv[1]["clv_6m"] == pytest.approx(73.797823, rel=1e-6)


def test_order_value_is_null_where_undefined(spark):
    summary = spark.createDataFrame([(1, 1.0, 2.0, 2, 10.0)], "customer_id long, recency double, tenure double, frequency long, monetary double")
    out = scoring.expected_order_value(summary, [dict(param_set="s", p=0.1, q=0.5, gamma=1.0)]).collect()
    assert out[0]["expected_average_profit"] is None


def test_special_functions(spark):
    zs = [1e-3, 0.3, 1.0, 4.5, 37.0, 1e5]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    rows = df.select("z", log_gamma(F.col("z")).alias("lg"), digamma(F.col("z")).alias("dg")).collect()
    for r in rows:
        assert r["lg"] == pytest.approx(math.lgamma(r["z"]), rel=1e-13, abs=1e-13)
        h = 1e-6 * max(1.0, r["z"])
        if r["z"] > 0.1:
            assert r["dg"] == pytest.approx((math.lgamma(r["z"] + h) - math.lgamma(r["z"] - h)) / (2 * h), rel=1e-6)


@pytest.fixture(scope="module")
def uk_summary(spark, data_root):
    lines = read_invoice_lines(spark, os.path.join(data_root, "sf0.001"))
    return lifetime_summary(lines, "2023-12-10 00:00:00", "United Kingdom").checkpoint(eager=True)


def test_purchase_fit_is_a_minimum(spark, uk_summary):
    fit = models.fit_purchase_model(uk_summary)
    best = models.purchase_objective(uk_summary, fit["r"], fit["alpha"], fit["a"], fit["b"])
    assert best == pytest.approx(fit["objective"], rel=1e-9, abs=1e-9)
    for name in models.PURCHASE_MODEL:
        for factor in (0.99, 1.01):
            p = {k: fit[k] for k in models.PURCHASE_MODEL}
            p[name] *= factor
            assert models.purchase_objective(uk_summary, **p) > best


def test_spend_fit_is_a_minimum_and_warns(spark, uk_summary):
    with pytest.warns(models.SpendModelWarning):
        fit = models.fit_spend_model(uk_summary)
    best = models.spend_objective(uk_summary, fit["p"], fit["q"], fit["gamma"])
    for name in models.SPEND_MODEL:
        for factor in (0.99, 1.01):
            p = {k: fit[k] for k in models.SPEND_MODEL}
            p[name] *= factor
            assert models.spend_objective(uk_summary, **p) > best


def test_grouped_fits_match_single_fits(spark, uk_summary):
    both = uk_summary.withColumn("g", F.lit("x")).unionByName(uk_summary.withColumn("g", F.lit("y")))
    fits = models.fit_spend_models(both, ["g"])
    single = models.fit_spend_model(uk_summary)
    for fit in fits:
        assert fit["p"] == pytest.approx(single["p"], rel=1e-5)
        assert fit["q"] == pytest.approx(single["q"], rel=1e-5)


def test_a_near_start_leads_to_the_same_fit_in_fewer_steps(uk_summary):
    for fit in (models.fit_purchase_models, models.fit_spend_models):
        (cold,) = fit(uk_summary)
        (near,) = fit(uk_summary, start=cold)
        assert near["iterations"] < cold["iterations"]
        for name, value in cold.items():
            if isinstance(value, float):
                assert math.isclose(near[name], value, rel_tol=1e-6)
