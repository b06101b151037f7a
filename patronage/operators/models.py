"""Penalised maximum-likelihood fits of the purchase (BG/NBD) and spend (Gamma-Gamma) models.

The customer table never leaves the executors.  It is first reduced to
weighted groups of identical model inputs and materialised; every optimiser
step is then one Spark aggregation that returns, for a handful of candidate
parameter vectors, the objective and its analytic gradient.  Only these few
numbers reach the driver, where a safeguarded Newton search over the log of
the parameters picks the next candidates.  The same aggregation also returns
the gradient at points a tiny offset away from the larger line-search
candidates, so the Hessian at the accepted point comes from differences of
analytic gradients without another pass over the data: a fit takes a handful
of Spark jobs instead of the twenty-odd of a quasi-Newton search.  Shorter
steps are only evaluated for fits that refuse the full one.  Many
independent fits (one per country, one per bootstrap replicate) run side by
side: each aggregation is grouped by fit, and every fit keeps its own search
state.

Objective: -mean(ll) + penalty * sum(theta^2), mean weighted by group counts.
Purchase model times are divided by the largest tenure before fitting and
alpha is scaled back afterwards.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.special import digamma, digamma_value, log_gamma
from patronage.operators.positions import BROADCAST_ROW_LIMIT, join_small
from patronage.session import checkpoint_root

PURCHASE_PENALTY = 0.001
SPEND_PENALTY = 0.01
START = 0.1
# Line-search step lengths along the Newton direction, tried in this order.
_STEPS = [1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 3e-3, 1e-3, 1e-4, 1e-5, 1e-6]
# The first _PROBED candidates also carry Hessian probes _PROBE away in each log-parameter.
_PROBED = 3
_PROBE = 1e-5
# Largest change of one log-parameter in one step (a factor of e^2).
_MAX_MOVE = 2.0
_MAX_ITER = 1000
_GTOL = 1e-9


class FitDidNotConverge(RuntimeError):
    """Raised when the likelihood search stops without meeting its convergence test."""


class SpendModelWarning(UserWarning):
    """The fitted spend model has q <= 1, so its population mean spend is undefined."""


# --------------------------------------------------------------------------- likelihoods


def _bgnbd_stages() -> list[dict[str, Column]]:
    """BG/NBD log-likelihood and gradient as successive projections over columns
    r, alpha, a, b, x, t_x, T.  Every special-function value gets a projection of
    its own, so each generated method stays small enough for the JIT compiler."""
    c = F.col
    pos = c("x") > 0
    return [
        {
            "_rx": c("r") + c("x"),
            "_bx": c("b") + c("x"),
            "_abx": c("a") + c("b") + c("x"),
            "_ln_aT": F.log(c("alpha") + c("T")),
            "_ln_atx": F.when(pos, F.log(c("alpha") + c("t_x"))),
            "_bx1": F.when(pos, c("b") + c("x") - 1),
        },
        {"_lg_rx": log_gamma(c("_rx"))},
        {"_lg_bx": log_gamma(c("_bx"))},
        {"_lg_abx": log_gamma(c("_abx"))},
        {"_psi_rx": digamma(c("_rx"))},
        {"_psi_bx": digamma(c("_bx"))},
        {"_psi_abx": digamma(c("_abx"))},
        {
            "_base": c("_lg_rx") - c("_lg_r") + c("r") * F.log(c("alpha")) + c("_lg_ab") + c("_lg_bx") - c("_lg_b")
            - c("_lg_abx"),
            "_l1": -c("_rx") * c("_ln_aT"),
            "_l2": F.when(pos, F.log(c("a")) - F.log(c("_bx1")) - c("_rx") * c("_ln_atx")),
        },
        {"_top": F.when(pos, F.greatest(c("_l1"), c("_l2"))).otherwise(c("_l1"))},
        {
            "_lse": c("_top")
            + F.log(F.exp(c("_l1") - c("_top")) + F.when(pos, F.exp(c("_l2") - c("_top"))).otherwise(F.lit(0.0)))
        },
        {
            "_w1": F.exp(c("_l1") - c("_lse")),
            "_w2": F.when(pos, F.exp(c("_l2") - c("_lse"))).otherwise(F.lit(0.0)),
        },
        {
            "_ll": c("_base") + c("_lse"),
            "_d0": c("_psi_rx") - c("_psi_r_") + F.log(c("alpha")) - c("_w1") * c("_ln_aT")
            - c("_w2") * F.coalesce(c("_ln_atx"), F.lit(0.0)),
            "_d1": c("r") / c("alpha") - c("_w1") * c("_rx") / (c("alpha") + c("T"))
            - c("_w2") * F.when(pos, c("_rx") / (c("alpha") + c("t_x"))).otherwise(F.lit(0.0)),
            "_d2": c("_psi_ab_") - c("_psi_abx") + c("_w2") / c("a"),
            "_d3": c("_psi_ab_") + c("_psi_bx") - c("_psi_b_") - c("_psi_abx")
            - c("_w2") * F.when(pos, F.lit(1.0) / c("_bx1")).otherwise(F.lit(0.0)),
        },
    ]


def _gamma_gamma_stages() -> list[dict[str, Column]]:
    """Gamma-Gamma log-likelihood and gradient over columns p, q, gamma, x, m."""
    c = F.col
    return [
        {"_px": c("p") * c("x"), "_pxq": c("p") * c("x") + c("q"), "_ln_gxm": F.log(c("gamma") + c("x") * c("m"))},
        {"_lg_pxq": log_gamma(c("_pxq"))},
        {"_lg_px": log_gamma(c("_px"))},
        {"_psi_pxq": digamma(c("_pxq"))},
        {"_psi_px": digamma(c("_px"))},
        {
            "_ll": c("_lg_pxq") - c("_lg_px") - c("_lg_q") + c("q") * F.log(c("gamma"))
            + (c("_px") - 1) * F.log(c("m")) + c("_px") * F.log(c("x")) - c("_pxq") * c("_ln_gxm"),
            "_d0": c("x") * (c("_psi_pxq") - c("_psi_px") + F.log(c("m")) + F.log(c("x")) - c("_ln_gxm")),
            "_d1": c("_psi_pxq") - c("_psi_q_") + F.log(c("gamma")) - c("_ln_gxm"),
            "_d2": c("q") / c("gamma") - c("_pxq") / (c("gamma") + c("x") * c("m")),
        },
    ]


def _bgnbd_param_terms(theta: Sequence[float]) -> dict[str, float]:
    r, _alpha, a, b = theta
    return {
        "_lg_r": math.lgamma(r), "_lg_b": math.lgamma(b), "_lg_ab": math.lgamma(a + b),
        "_psi_r_": digamma_value(r), "_psi_b_": digamma_value(b), "_psi_ab_": digamma_value(a + b),
    }


def _gamma_gamma_param_terms(theta: Sequence[float]) -> dict[str, float]:
    return {"_lg_q": math.lgamma(theta[1]), "_psi_q_": digamma_value(theta[1])}


@dataclass
class _Model:
    names: list[str]
    inputs: list[str]
    stages: object
    penalty: float
    param_terms: object = None
    _built: list | None = None
    _aggs: list | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``_ll`` and ``_d0..`` to rows carrying the inputs and parameters."""
        if self._built is None:
            self._built = self.stages()
        for stage in self._built:
            df = df.withColumns(stage)
        return df

    def aggregates(self) -> list[Column]:
        """Weighted sums of the log-likelihood and its gradient."""
        if self._aggs is None:
            w = F.col("_w")
            self._aggs = [
                F.sum(w).alias("_sw"),
                F.sum(w * F.col("_ll")).alias("_ll"),
                *[F.sum(w * F.col(f"_d{i}")).alias(f"_d{i}") for i in range(len(self.names))],
            ]
        return self._aggs


PURCHASE_MODEL = ["r", "alpha", "a", "b"]
SPEND_MODEL = ["p", "q", "gamma"]


# --------------------------------------------------------------------------- search state


@dataclass
class _Search:
    phi: np.ndarray
    f: float = math.nan
    g: np.ndarray | None = None
    h: np.ndarray | None = None
    iterations: int = 0
    done: bool = False
    converged: bool = False
    reason: str = ""
    trials: tuple = ()


def _evaluate(data: DataFrame, model: _Model, trials: dict) -> dict:
    """One Spark job: objective and gradient (in log-parameter space) of every trial vector.

    ``trials`` maps fit key -> list of log-parameter vectors; returns the same shape
    with (objective, gradient) pairs.
    """
    spark = data.sparkSession
    rows = []
    for key, vecs in trials.items():
        for k, phi in enumerate(vecs):
            theta = [float(t) for t in np.exp(np.clip(phi, -50, 50))]
            extra = model.param_terms(theta) if model.param_terms else {}
            rows.append((key, k, *theta, *extra.values()))
    extra_names = list(model.param_terms([1.0] * len(model.names))) if model.param_terms else []
    cand = spark.createDataFrame(rows, ["_fit", "_k", *model.names, *extra_names])
    # The trial table has (fits x trials) rows, known here without a job.
    cand = F.broadcast(cand) if len(rows) <= BROADCAST_ROW_LIMIT else cand
    sums = model.apply(data.join(cand, "_fit")).groupBy("_fit", "_k").agg(*model.aggregates())
    out: dict = {key: [None] * len(vecs) for key, vecs in trials.items()}
    for row in sums.collect():
        key, k = row["_fit"], row["_k"]
        phi = np.asarray(trials[key][k], dtype="float64")
        theta = np.exp(phi)
        sw = row["_sw"]
        lam = model.penalty
        f = -row["_ll"] / sw + lam * float(np.sum(theta**2))
        grad_theta = np.array([-row[f"_d{i}"] / sw for i in range(len(model.names))]) + 2 * lam * theta
        g = grad_theta * theta
        if not (math.isfinite(f) and np.all(np.isfinite(g))):
            f, g = math.inf, None
        out[key][k] = (f, g)
    return out


def _probes(phi: np.ndarray) -> list[np.ndarray]:
    return [phi + _PROBE * e for e in np.eye(len(phi))]


def _probed_hessian(g: np.ndarray, probes: Sequence) -> np.ndarray | None:
    """Symmetrised forward differences of the analytic gradient; None when a probe failed."""
    if any(res is None or res[1] is None for res in probes):
        return None
    h = np.array([(res[1] - g) / _PROBE for res in probes])
    return 0.5 * (h + h.T)


def _newton_direction(h: np.ndarray | None, g: np.ndarray) -> np.ndarray:
    """-H^-1 g with the eigenvalues of H replaced by their absolute values (bounded away from
    zero), so the direction always descends; steepest descent without a usable H."""
    if h is None or not np.all(np.isfinite(h)):
        d = -g
    else:
        w, v = np.linalg.eigh(h)
        top = float(np.max(np.abs(w)))
        if not top > 0:
            d = -g
        else:
            d = -(v @ ((v.T @ g) / np.maximum(np.abs(w), 1e-8 * top)))
    move = float(np.max(np.abs(d)))
    return d * (_MAX_MOVE / move) if move > _MAX_MOVE else d


def _bfgs_update(h: np.ndarray | None, sk: np.ndarray, yk: np.ndarray) -> np.ndarray | None:
    """Quasi-Newton update of the Hessian estimate, for steps too short to carry probes."""
    sy = float(sk @ yk)
    if sy <= 1e-18:
        return h
    if h is None:
        return np.eye(len(sk)) * float(yk @ yk) / sy
    hs = h @ sk
    shs = float(sk @ hs)
    if shs <= 0:
        return np.eye(len(sk)) * float(yk @ yk) / sy
    return h + np.outer(yk, yk) / sy - np.outer(hs, hs) / shs


def _descends(s: _Search, result: tuple, step: float) -> bool:
    """Whether a trial at ``step`` along the Newton direction lowers the objective enough."""
    return result[1] is not None and result[0] <= s.f + 1e-4 * step * float(s.trials[0] @ s.g)


def _search(data: DataFrame, model: _Model, keys: Sequence, start: dict | None = None) -> dict[object, _Search]:
    """Newton search over log-parameters for every fit key at once, one or two Spark jobs per step.

    ``start`` has the parameters to start from by key.  The full step is nearly always taken, so
    it is tried alone; a second job tries the shorter steps of those fits that refuse it.
    """
    n = len(model.names)
    state = {key: _Search(phi=np.log(np.asarray(start[key] if start else [START] * n, dtype="float64"))) for key in keys}
    first = _evaluate(data, model, {key: [s.phi, *_probes(s.phi)] for key, s in state.items()})
    for key, s in state.items():
        res = first[key]
        if res[0] is None or res[0][1] is None:
            s.done, s.reason = True, "objective not finite at the starting point"
            continue
        s.f, s.g = res[0]
        s.h = _probed_hessian(s.g, res[1:])
    for _ in range(_MAX_ITER):
        active = [key for key, s in state.items() if not s.done]
        if not active:
            break
        trials = {}
        for key in active:
            s = state[key]
            d = _newton_direction(s.h, s.g)
            points = [s.phi + step * d for step in _STEPS]
            trials[key] = [points[0], *_probes(points[0])]
            s.trials = (d, points)
        full = _evaluate(data, model, trials)
        shorter = {}
        for key in active:
            if full[key][0] is None or not _descends(state[key], full[key][0], _STEPS[0]):
                points = state[key].trials[1]
                shorter[key] = points[1:] + [p for point in points[1:_PROBED] for p in _probes(point)]
        shorter = _evaluate(data, model, shorter) if shorter else {}
        untried = [None] * (len(_STEPS) - 1)
        for key in active:
            s = state[key]
            s.iterations += 1
            points = s.trials[1]
            more = shorter.get(key, untried)
            res = [full[key][0], *more[: len(untried)], *full[key][1:], *more[len(untried) :]]
            chosen = None
            for i, step in enumerate(_STEPS):
                if res[i] is not None and _descends(s, res[i], step):
                    chosen = i
                    break
            gmax = float(np.max(np.abs(s.g)))
            if chosen is None:
                finite = [r[0] for r in res[: len(_STEPS)] if r is not None and r[1] is not None]
                if gmax < 1e-5 and (gmax < 1e-6 or (finite and min(finite) >= s.f - 1e-15 * (1 + abs(s.f)))):
                    s.done, s.converged = True, True
                elif s.h is not None:
                    s.h = None
                else:
                    s.done, s.reason = True, "no step decreases the objective"
                continue
            f_new, g_new = res[chosen]
            sk = points[chosen] - s.phi
            h = None
            if chosen < _PROBED:
                base = len(_STEPS) + chosen * n
                h = _probed_hessian(g_new, res[base : base + n])
            s.h = h if h is not None else _bfgs_update(s.h, sk, g_new - s.g)
            f_old = s.f
            s.phi, s.f, s.g = points[chosen], f_new, g_new
            gmax = float(np.max(np.abs(g_new)))
            if gmax < _GTOL or (
                abs(f_old - f_new) <= 1e-15 * (1 + abs(f_new)) and float(np.max(np.abs(sk))) < 1e-10 and gmax < 1e-5
            ):
                s.done, s.converged = True, True
    for s in state.values():
        if not s.done:
            s.done, s.reason = True, f"no convergence in {_MAX_ITER} iterations"
    return state


# --------------------------------------------------------------------------- public fits


def _fit_keys(df: DataFrame, by: Sequence[str]) -> Column:
    if not by:
        return F.lit("all")
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in by])


def _spread(df: DataFrame) -> DataFrame:
    """Spread the (small) fitting table over all cores: every optimiser step is CPU-heavy per row."""
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n)


def purchase_model_data(summary: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Weighted groups of identical (x, t_x, T) per fit, times scaled by the fit's largest tenure."""
    by = list(by)
    base = summary.select(
        *by,
        _fit_keys(summary, by).alias("_fit"),
        F.col("frequency").cast("double").alias("x"),
        F.col("recency").cast("double").alias("t_x"),
        F.col("tenure").cast("double").alias("T"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w0"),
    ).filter(F.col("_w0") > 0)
    scale = base.groupBy("_fit").agg(F.max("T").alias("_scale"))
    scaled = join_small(base, scale, ["_fit"])
    grouped = scaled.groupBy("_fit", "_scale", "x", "t_x", "T").agg(F.sum("_w0").alias("_w")).select(
        "_fit", "_scale", "x", (F.col("t_x") / F.col("_scale")).alias("t_x"), (F.col("T") / F.col("_scale")).alias("T"), "_w"
    )
    return _spread(grouped)


def spend_model_data(summary: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    by = list(by)
    base = summary.select(
        _fit_keys(summary, by).alias("_fit"),
        F.col("frequency").cast("double").alias("x"),
        F.col("monetary").cast("double").alias("m"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w0"),
    ).filter(F.col("_w0") > 0)
    return _spread(base.groupBy("_fit", "x", "m").agg(F.sum("_w0").alias("_w")))


def _validate_purchase_inputs(summary: DataFrame) -> None:
    bad = summary.filter(
        (F.col("recency") < 0) | (F.col("recency") > F.col("tenure")) | (F.col("frequency") < 0)
        | F.col("recency").isNull() | F.col("tenure").isNull() | F.col("frequency").isNull()
    ).limit(1).count()
    if bad:
        raise ValueError("purchase model inputs need 0 <= recency <= tenure and a whole frequency")


def fit_purchase_models(
    summary: DataFrame,
    by: Sequence[str] = (),
    *,
    penalty: float = PURCHASE_PENALTY,
    weight: str | None = None,
    start: dict | None = None,
) -> list[dict]:
    """Fit BG/NBD per ``by`` group (one fit when empty).  Returns one dict per fit with the
    group key values, ``r``, ``alpha``, ``a``, ``b``, ``objective`` (scaled time),
    ``converged`` and ``reason``; parameters are None for fits that failed.  ``start`` names
    parameters to start all fits from, such as those of a fit over all groups."""
    spark = summary.sparkSession
    checkpoint_root(spark)
    data = purchase_model_data(summary, by, weight).checkpoint(eager=True)
    keys_df = data.select("_fit", "_scale").distinct()
    scales = {r["_fit"]: r["_scale"] for r in keys_df.collect()}
    model = _Model(PURCHASE_MODEL, ["x", "t_x", "T"], _bgnbd_stages, penalty, _bgnbd_param_terms)
    near = {key: [start["r"], start["alpha"] / scale, start["a"], start["b"]] for key, scale in scales.items()} if start else None
    state = _search(data, model, list(scales), near)
    out = []
    for key, s in state.items():
        theta = np.exp(s.phi)
        row = dict(_fit=key, converged=s.converged, reason=s.reason, iterations=s.iterations)
        if s.converged:
            row.update(r=float(theta[0]), alpha=float(theta[1] * scales[key]), a=float(theta[2]), b=float(theta[3]), objective=float(s.f))
        else:
            row.update(r=None, alpha=None, a=None, b=None, objective=None)
        out.append(row)
    return out


def fit_spend_models(
    summary: DataFrame,
    by: Sequence[str] = (),
    *,
    penalty: float = SPEND_PENALTY,
    weight: str | None = None,
    start: dict | None = None,
) -> list[dict]:
    """Fit Gamma-Gamma per ``by`` group; same layout as :func:`fit_purchase_models`
    with ``p``, ``q``, ``gamma``."""
    spark = summary.sparkSession
    checkpoint_root(spark)
    bad = summary.filter((F.col("monetary") <= 0) | (F.col("frequency") <= 0)).limit(1).count()
    if bad:
        raise ValueError("spend model inputs need monetary > 0 and frequency > 0")
    data = spend_model_data(summary, by, weight).checkpoint(eager=True)
    keys = [r["_fit"] for r in data.select("_fit").distinct().collect()]
    model = _Model(SPEND_MODEL, ["x", "m"], _gamma_gamma_stages, penalty, _gamma_gamma_param_terms)
    near = {key: [start[name] for name in SPEND_MODEL] for key in keys} if start else None
    state = _search(data, model, keys, near)
    out = []
    for key, s in state.items():
        theta = np.exp(s.phi)
        row = dict(_fit=key, converged=s.converged, reason=s.reason, iterations=s.iterations)
        if s.converged:
            row.update(p=float(theta[0]), q=float(theta[1]), gamma=float(theta[2]), objective=float(s.f))
        else:
            row.update(p=None, q=None, gamma=None, objective=None)
        out.append(row)
    return out


def fit_purchase_model(summary: DataFrame, *, penalty: float = PURCHASE_PENALTY) -> dict:
    """One BG/NBD fit over the whole summary; raises :class:`FitDidNotConverge` on failure."""
    _validate_purchase_inputs(summary)
    (fit,) = fit_purchase_models(summary, penalty=penalty)
    if not fit["converged"]:
        raise FitDidNotConverge(f"purchase model fit failed: {fit['reason']}")
    return {k: fit[k] for k in ("r", "alpha", "a", "b", "objective", "iterations")}


def fit_spend_model(summary: DataFrame, *, penalty: float = SPEND_PENALTY) -> dict:
    """One Gamma-Gamma fit; raises :class:`FitDidNotConverge` on failure and warns when q <= 1."""
    (fit,) = fit_spend_models(summary, penalty=penalty)
    if not fit["converged"]:
        raise FitDidNotConverge(f"spend model fit failed: {fit['reason']}")
    if fit["q"] <= 1:
        warnings.warn(
            f"fitted spend model has q = {fit['q']:.4g} <= 1: the population mean spend is undefined",
            SpendModelWarning,
            stacklevel=2,
        )
    return {k: fit[k] for k in ("p", "q", "gamma", "objective", "iterations")}


def _objective(data: DataFrame, model: _Model, theta: Sequence[float]) -> float:
    values = dict(zip(model.names, theta))
    values.update(model.param_terms(list(theta)) if model.param_terms else {})
    rows = data.withColumns({n: F.lit(float(v)) for n, v in values.items()})
    s = model.apply(rows).agg(F.sum(F.col("_w") * F.col("_ll")), F.sum("_w")).collect()[0]
    return -s[0] / s[1] + model.penalty * sum(t * t for t in theta)


def purchase_objective(summary: DataFrame, r: float, alpha: float, a: float, b: float, penalty: float = PURCHASE_PENALTY) -> float:
    """The penalised objective of given (unscaled) purchase parameters, in scaled time."""
    data = purchase_model_data(summary)
    scale = data.agg(F.max("_scale")).collect()[0][0]
    model = _Model(PURCHASE_MODEL, ["x", "t_x", "T"], _bgnbd_stages, penalty, _bgnbd_param_terms)
    return _objective(data, model, [r, alpha / scale, a, b])


def spend_objective(summary: DataFrame, p: float, q: float, gamma: float, penalty: float = SPEND_PENALTY) -> float:
    """The penalised objective of given spend parameters."""
    data = spend_model_data(summary)
    model = _Model(SPEND_MODEL, ["x", "m"], _gamma_gamma_stages, penalty, _gamma_gamma_param_terms)
    return _objective(data, model, [p, q, gamma])
