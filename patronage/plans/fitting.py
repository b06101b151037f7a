"""Model-fitting jobs: the two fits, a holdout check, per-country fits and bootstrap intervals."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.lines import ts_literal
from patronage.operators import models, scoring
from patronage.operators.cleaning import lifetime_lines
from patronage.operators.customers import DEFAULT_AS_OF, DEFAULT_COUNTRY, lifetime_summary
from patronage.plans.lifetime import summary_of
from patronage.session import checkpoint_root
from patronage.sources.tables import read_invoice_lines

log = logging.getLogger("patronage")

HOLDOUT_START = "2023-06-01 00:00:00"
# Weeks from the holdout start to the default analysis date (192 days).
HOLDOUT_WEEKS = 192 / 7
MIN_COUNTRY_CUSTOMERS = 20
BOOTSTRAP_REPLICATES = 40
BOOTSTRAP_SEED = 17


def _one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([values], schema)


def purchase_model_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """BG/NBD parameters fitted to the UK lifetime summary, with the minimised objective."""
    fit = models.fit_purchase_model(summary_of(spark, data_dir))
    log.info("purchase model fit: %s", fit)
    return _one_row(spark, fit, "r double, alpha double, a double, b double, objective double, iterations int").drop(
        "iterations"
    )


def spend_model_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamma-Gamma parameters fitted to the UK lifetime summary, with the minimised objective."""
    fit = models.fit_spend_model(summary_of(spark, data_dir))
    log.info("spend model fit: %s", fit)
    return _one_row(spark, fit, "p double, q double, gamma double, objective double, iterations int").drop(
        "iterations"
    )


def holdout_validation(lines: DataFrame, cutoff: str, end_weeks: float, country: str = DEFAULT_COUNTRY) -> tuple[DataFrame, dict]:
    """Fit the purchase model on lines before ``cutoff`` and compare expected with actual
    purchases over the following ``end_weeks`` weeks, per calibration customer."""
    spark = lines.sparkSession
    checkpoint_root(spark)
    before = lines.filter(F.col("invoice_date") < ts_literal(cutoff))
    calibration = lifetime_summary(before, cutoff, country).checkpoint(eager=True)
    fit = models.fit_purchase_model(calibration)
    log.warning("holdout calibration fit: %s", fit)
    after = lifetime_lines(lines, country).filter(F.col("invoice_date") >= ts_literal(cutoff))
    actual = after.groupBy("customer_id").agg(F.count_distinct("invoice").alias("actual_holdout"))
    params = [dict(param_set="fitted", **{k: fit[k] for k in models.PURCHASE_MODEL})]
    expected = scoring.expected_purchases(calibration, params, {"expected_holdout": end_weeks})
    out = (
        calibration.select("customer_id", F.col("frequency").alias("frequency_cal"))
        .join(expected.select("customer_id", "expected_holdout"), "customer_id")
        .join(actual, "customer_id", "left")
        .select(
            "customer_id",
            "frequency_cal",
            "expected_holdout",
            F.coalesce(F.col("actual_holdout"), F.lit(0)).cast("bigint").alias("actual_holdout"),
        )
    )
    return out, fit


def model_holdout_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase model fitted before June 2023: expected against actual purchases afterwards."""
    out, _ = holdout_validation(read_invoice_lines(spark, data_dir), HOLDOUT_START, HOLDOUT_WEEKS)
    return out


def clv_calibration_by_decile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout check per decile of expected holdout purchases: customers are ordered by
    their prediction (ties by customer id) and cut into ten equal-count groups, and each
    group's mean and total expected purchases are set against the purchases it made.
    A well-calibrated model tracks the actual column in every decile, not only in total."""
    out, _ = holdout_validation(read_invoice_lines(spark, data_dir), HOLDOUT_START, HOLDOUT_WEEKS)
    return scoring.calibration_groups(out, "expected_holdout", "actual_holdout", "customer_id", 10)


def country_model_fits(lines: DataFrame, as_of=DEFAULT_AS_OF, min_customers: int = MIN_COUNTRY_CUSTOMERS) -> DataFrame:
    """Both models fitted separately for every country (exact text) with enough repeat customers.

    All countries' fits run side by side: one aggregation per optimiser step covers them all.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    summary = lifetime_summary(lines, as_of, None, by=["country"]).checkpoint(eager=True)
    sizes = summary.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
    eligible = sizes.filter(F.col("customers") >= min_customers)
    kept = summary.join(F.broadcast(eligible.select("country")), "country")
    purchase = {r["_fit"]: r for r in models.fit_purchase_models(kept, ["country"])}
    spend = {r["_fit"]: r for r in models.fit_spend_models(kept, ["country"])}
    rows = []
    for row in eligible.collect():
        c = row["country"]
        pr, sp = purchase.get(c, {}), spend.get(c, {})
        rows.append(
            (c, row["customers"], *[pr.get(k) for k in models.PURCHASE_MODEL], *[sp.get(k) for k in models.SPEND_MODEL])
        )
    schema = "country string, customers bigint, r double, alpha double, a double, b double, p double, q double, gamma double"
    return spark.createDataFrame(rows, schema)


def country_model_fits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and spend models per country with at least twenty repeat customers."""
    return country_model_fits(read_invoice_lines(spark, data_dir))


def poisson_weight(key, replicate, seed: int, max_count: int = 20):
    """A deterministic Poisson(1) draw per (key, replicate), for resampling without a shuffle."""
    h = F.xxhash64(key, replicate, F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    cdf, term, weight = 0.0, math.exp(-1.0), F.lit(0)
    for k in range(max_count):
        cdf += term
        term /= k + 1
        weight = weight + (u >= F.lit(cdf)).cast("int")
    return weight


def bootstrap_intervals(
    summary: DataFrame, replicates: int = BOOTSTRAP_REPLICATES, level: float = 0.95, seed: int = BOOTSTRAP_SEED
) -> DataFrame:
    """Percentile intervals of every model parameter from refits on Poisson-resampled customers.

    Each customer gets an independent Poisson(1) weight in every replicate; all replicate
    fits run side by side in one optimiser loop, starting from the fit over all customers.
    """
    spark = summary.sparkSession
    checkpoint_root(spark)
    summary = summary.checkpoint(eager=True)
    full_p = models.fit_purchase_model(summary)
    full_s = models.fit_spend_model(summary)
    reps = summary.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    reps = reps.withColumn("_weight", poisson_weight(F.col("customer_id"), F.col("replicate"), seed))
    reps = reps.filter(F.col("_weight") > 0)
    fits = models.fit_purchase_models(reps, ["replicate"], weight="_weight", start=full_p)
    fits += models.fit_spend_models(reps, ["replicate"], weight="_weight", start=full_s)
    rows = []
    for fit in fits:
        for name in models.PURCHASE_MODEL + models.SPEND_MODEL:
            if name in fit and fit[name] is not None:
                model = "purchase" if name in models.PURCHASE_MODEL else "spend"
                rows.append((model, name, int(fit["_fit"]), float(fit[name])))
    draws = spark.createDataFrame(rows, "model string, parameter string, replicate int, value double")
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    estimates = {**{k: full_p[k] for k in models.PURCHASE_MODEL}, **{k: full_s[k] for k in models.SPEND_MODEL}}
    est = spark.createDataFrame([(k, float(v)) for k, v in estimates.items()], "parameter string, estimate double")
    intervals = draws.groupBy("model", "parameter").agg(
        F.percentile("value", lo).alias("lower"),
        F.percentile("value", hi).alias("upper"),
        F.count(F.lit(1)).alias("replicates"),
    )
    return intervals.join(F.broadcast(est), "parameter").select(
        "model", "parameter", "estimate", "lower", "upper", "replicates"
    )


def fit_bootstrap_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap intervals of the fitted purchase and spend parameters (UK repeat customers)."""
    return bootstrap_intervals(summary_of(spark, data_dir))

