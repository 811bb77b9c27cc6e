"""Ridge, lasso and elastic-net regression, and their cross-validation.

The objective is Spark ML's ``LinearRegression`` with its defaults (an
intercept, internal standardization):

    (1/2n) sum (y - b0 - x.b)^2 + lambda alpha sum s_j |b_j|
        + lambda (1 - alpha) / (2 s_y) sum (s_j b_j)^2

with population standard deviations ``s_j`` and ``s_y``. Put on the
standardized scale ``w_j = b_j s_j / s_y`` it becomes

    1/2 w'Rw - r'w + e alpha |w|_1 + e (1 - alpha) / 2 |w|^2,   e = lambda / s_y

where ``R`` is the predictors' correlation matrix and ``r`` their correlation
with the target. It depends on the rows only through the moments in
``tclens.operators.moments``, so one distributed pass over the table serves
every fit of a grid search: each fold's training moments are the total minus
that fold. Solving on p x p matrices is what Spark ML's normal-equation
solver also does on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import sql_balanced, sql_double, sql_name
from tclens.operators.moments import FoldMoments, Moments
from tclens.sources.local import local_frame

# Default grid: lambda varies slowest, alpha fastest.
REG_PARAMS = (0.001, 0.01, 0.1, 0.5, 1.0)
ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model in raw units, with its feature names."""

    features: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float
    reg_param: float
    elastic_net_param: float

    def prediction(self) -> Column:
        """b0 + x.b as a Spark expression (evaluated on executors, code-generated)."""
        terms = [f"{sql_name(f)} * {sql_double(b)}" for f, b in zip(self.features, self.coefficients) if b != 0.0]
        if not terms:
            return F.expr(sql_double(self.intercept))
        return F.expr(f"{sql_double(self.intercept)} + {sql_balanced('+', terms)}")


def _kkt_solution(Q: np.ndarray, r: np.ndarray, l1: float, w: np.ndarray) -> np.ndarray | None:
    """Exact minimizer for the active set and signs of ``w``, if it satisfies the optimality conditions."""
    active = np.flatnonzero(w)
    signs = np.sign(w[active])
    exact = np.zeros_like(w)
    if len(active):
        # Least squares gives tied predictors equal shares.
        exact[active] = np.linalg.lstsq(Q[np.ix_(active, active)], r[active] - l1 * signs, rcond=1e-13)[0]
        if np.any(np.sign(exact[active]) != signs):
            return None
    grad = r - Q @ exact
    slack = 1e-9 * max(l1, 1e-300) + 1e-13 * float(np.max(np.abs(r), initial=0.0))
    if np.any(np.abs(np.delete(grad, active)) > l1 + slack):
        return None
    return exact


def _homotopy(Q: np.ndarray, r: np.ndarray, targets: list[float]) -> list[np.ndarray | None]:
    """Exact minimizers of 1/2 w'Qw - r'w + t |w|_1 for each t in ``targets``.

    Homotopy (LARS with the lasso modification): the solution is piecewise
    linear in t. Starting from w = 0 at t = max|r|, each step follows the
    direction that keeps every active correlation at +-t until a predictor
    enters or an active coefficient reaches zero. Targets it does not reach
    stay None: tied predictors or a singular Q can end the path early.
    """
    p = len(r)
    order = sorted(range(len(targets)), key=lambda i: -targets[i])
    out: list[np.ndarray | None] = [None] * len(targets)
    w = np.zeros(p)
    c = r.copy()
    t = float(np.max(np.abs(c)))
    active: list[int] = []
    is_active = np.zeros(p, dtype=bool)
    tiny = 1e-14 * max(1.0, t)
    k = 0
    while k < len(order) and targets[order[k]] >= t:
        out[order[k]] = w.copy()
        k += 1
    if k < len(order):
        active.append(int(np.argmax(np.abs(c))))
        is_active[active[-1]] = True
    steps = 0
    while k < len(order) and steps < 50 * p + 100:
        steps += 1
        A = np.array(active, dtype=int)
        s = np.where(w[A] != 0, np.sign(w[A]), np.sign(c[A]))
        try:
            d = np.linalg.solve(Q[np.ix_(A, A)], s)
        except np.linalg.LinAlgError:
            return out
        a = Q[:, A] @ d
        target = targets[order[k]]
        gamma, event, who = t - target, "target", -1
        inactive = np.flatnonzero(~is_active)
        if len(inactive):
            ci, ai = c[inactive], a[inactive]
            with np.errstate(divide="ignore", invalid="ignore"):
                g_up = np.where(1 - ai > 1e-15, (t - ci) / (1 - ai), np.inf)
                g_dn = np.where(1 + ai > 1e-15, (t + ci) / (1 + ai), np.inf)
            g = np.minimum(np.where(g_up > tiny, g_up, np.inf), np.where(g_dn > tiny, g_dn, np.inf))
            j = int(np.argmin(g))
            if g[j] < gamma:
                gamma, event, who = float(g[j]), "add", int(inactive[j])
        with np.errstate(divide="ignore", invalid="ignore"):
            g_zero = np.where((w[A] != 0) & (d * np.sign(w[A]) < 0), -w[A] / d, np.inf)
        g_zero = np.where(g_zero > tiny, g_zero, np.inf)
        if len(g_zero) and np.min(g_zero) < gamma:
            i = int(np.argmin(g_zero))
            gamma, event, who = float(g_zero[i]), "drop", int(A[i])
        w[A] += gamma * d
        t -= gamma
        if event == "drop":
            w[who] = 0.0
            active.remove(who)
            is_active[who] = False
        elif event == "add":
            active.append(who)
            is_active[who] = True
        c = r - Q @ w
        if event == "target":
            t = target
            exact = _kkt_solution(Q, r, t, w)
            out[order[k]] = exact if exact is not None else w.copy()
            k += 1
            if not active and k < len(order):
                active.append(int(np.argmax(np.abs(c))))
                is_active[active[-1]] = True
    return out


def is_optimal(Q: np.ndarray, r: np.ndarray, l1: float, w: np.ndarray, slack: float = 1e-8) -> bool:
    """Whether ``w`` meets the optimality conditions of the lasso problem, to ``slack`` of the largest |r|."""
    if not np.all(np.isfinite(w)):
        return False
    slack *= float(np.max(np.abs(r), initial=0.0))
    gradient = r - Q @ w
    kept = w != 0
    return bool(np.all(np.abs(gradient[kept] - l1 * np.sign(w[kept])) <= slack) and np.all(np.abs(gradient[~kept]) <= l1 + slack))


def _may_differ(Q: np.ndarray, r: np.ndarray, l1: float, w: np.ndarray) -> bool:
    """Whether a predictor left out pulls as hard as those kept, so that it could replace one of them."""
    pull = np.abs(r - Q @ w)
    return l1 > 0 and bool(np.any(pull[w == 0] >= l1 * (1.0 - 1e-9))) and bool(np.any(w))


def unpenalized(Q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """A minimizer of 1/2 w'Qw - r'w."""
    return np.linalg.lstsq(Q, r, rcond=1e-14)[0]


def optimality_gap(Q: np.ndarray, r: np.ndarray, l1: float, w: np.ndarray, free: np.ndarray | None = None) -> float:
    """At most this much lies between the lasso objective at ``w`` and its minimum.

    Any v whose pulls r - Qv stay within the penalty bounds the minimum by
    -1/2 v'Qv. Such a v lies between ``w`` and the unpenalized solution
    ``free``, which has no pulls.
    """
    excess = max(float(np.max(np.abs(r - Q @ w), initial=0.0)) / l1 - 1.0, 0.0)
    v = (w + excess * (unpenalized(Q, r) if free is None else free)) / (1.0 + excess)
    return float(0.5 * (w @ Q @ w + v @ Q @ v) - r @ w + l1 * np.sum(np.abs(w)))


# As a share of the variance that the predictors can explain. Predictions are then off by about a millionth of the target's deviation.
PROVEN_GAP = 1e-12


def _interior_point(Q: np.ndarray, r: np.ndarray, l1: float) -> np.ndarray:
    """Minimizer of 1/2 w'Qw - r'w + l1 |w|_1 for any Q, tied and dependent predictors included.

    ``w`` is the difference of two positive parts (rows of ``x``), and every
    part has a positive multiplier in ``z``. Newton steps, corrected for their
    own second-order error, drive the products x z to zero. Tied predictors
    share their weight. The steps end at a proven gap.
    """
    p = len(r)
    signs = np.array([[1.0], [-1.0]])
    x, z = np.ones((2, p)), np.full((2, p), max(l1, float(np.max(np.abs(r)))))
    free = unpenalized(Q, r)
    enough = PROVEN_GAP * float(r @ free)
    best, gap = np.zeros(p), optimality_gap(Q, r, l1, np.zeros(p), free)
    for _ in range(100):
        off = l1 - signs * (r - Q @ (x[0] - x[1])) - z
        ratio = x / z
        size = np.sqrt(ratio.sum(axis=0))
        system = np.eye(p) + size[:, None] * Q * size

        def newton(products: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
            """The steps of x and z that bring x z to ``products`` to first order, and how far they can go."""
            free = products / z - x - ratio * off
            turned = signs * (Q @ (size * np.linalg.solve(system, (free[0] - free[1]) / size))) + off
            dx, dz = products / z - x - ratio * turned, turned
            shrink = max(float(np.max(-dx / x)), float(np.max(-dz / z)))
            return dx, dz, min(1.0, 1.0 / shrink) if shrink > 0 else 1.0

        mean = float(np.mean(x * z))
        dx, dz, length = newton(np.zeros((2, p)))
        reached = float(np.mean((x + length * dx) * (z + length * dz)))
        dx, dz, length = newton(mean * (reached / mean) ** 3 - dx * dz)
        length *= 0.995
        x, z = x + length * dx, z + length * dz
        if not (np.all(x > 0) and np.all(z > 0)):
            break  # the numbers have no digits left to improve
        w = np.where(np.any(x > z, axis=0), x[0] - x[1], 0.0)
        for found in (w, _kkt_solution(Q, r, l1, w)):
            if found is not None and (own := optimality_gap(Q, r, l1, found, free)) < gap:
                best, gap = found, own
        if gap <= enough:
            return best
    raise ArithmeticError(f"the fit for an L1 penalty of {l1:g} ended {gap:g} above the optimum")


def l1_path(Q: np.ndarray, r: np.ndarray, targets: list[float]) -> list[np.ndarray]:
    """Minimizers of 1/2 w'Qw - r'w + t |w|_1 for each t in ``targets``, each checked for optimality.

    The exact path is followed first. Tied or linearly dependent predictors can
    break it off or leave several minimizers; an interior-point method then
    finds the one in which tied predictors share their weight.
    """
    if len(r) == 0:
        return [np.zeros(0) for _ in targets]
    out = _homotopy(Q, r, targets)
    settled = [w is not None and is_optimal(Q, r, t, w) and not _may_differ(Q, r, t, w) for t, w in zip(targets, out)]
    return [w if done else _interior_point(Q, r, t) for t, w, done in zip(targets, out, settled)]


def solve_standardized(R: np.ndarray, r: np.ndarray, e: float, alpha: float) -> np.ndarray:
    """Minimize 1/2 w'Rw - r'w + e alpha |w|_1 + e (1 - alpha)/2 |w|^2 exactly.

    Ridge is a linear solve; with an L1 part the L2 part joins the quadratic
    term and the homotopy of ``l1_path`` gives the exact solution.
    """
    p = len(r)
    if p == 0:
        return np.zeros(0)
    l1, l2 = e * alpha, e * (1.0 - alpha)
    Q = R + l2 * np.eye(p)
    if l1 == 0.0:
        return np.linalg.solve(Q, r)
    return l1_path(Q, r, [l1])[0]


@dataclass(frozen=True)
class _Standardized:
    features: tuple[str, ...]
    keep: np.ndarray  # predictors that vary
    R: np.ndarray
    r: np.ndarray
    s_x: np.ndarray
    s_y: float
    mean_x: np.ndarray
    mean_y: float


def _standardize(m: Moments, target: str) -> _Standardized:
    features = tuple(c for c in m.columns if c != target)
    xi = [m.columns.index(c) for c in features]
    yi = m.columns.index(target)
    n = m.n
    var = np.clip(np.diag(m.comoment), 0.0, None) / n  # population variances
    s_x = np.sqrt(var[xi])
    s_y = float(np.sqrt(var[yi]))
    keep = ~m.constant[xi] & (s_x > 0)
    k = np.flatnonzero(keep)
    cx = m.comoment[np.ix_(xi, xi)][np.ix_(k, k)] / n
    R = cx / np.outer(s_x[k], s_x[k])
    cxy = m.comoment[np.ix_(xi, [yi])][k, 0] / n
    r = cxy / (s_x[k] * s_y) if s_y > 0 else np.zeros(len(k))
    return _Standardized(features, keep, R, r, s_x, s_y, m.mean[xi], float(m.mean[yi]))


def _to_raw(st: _Standardized, w: np.ndarray, reg_param: float, elastic_net_param: float) -> LinearFit:
    b = np.zeros(len(st.features))
    if len(w):
        b[st.keep] = w * st.s_y / st.s_x[st.keep]
    intercept = st.mean_y - float(b @ st.mean_x)
    return LinearFit(st.features, b, intercept, reg_param, elastic_net_param)


def fit_path(m: Moments, target: str, reg_params, elastic_net_param: float) -> list[LinearFit]:
    """Fits for several lambdas at one alpha; a lasso shares one homotopy path."""
    st = _standardize(m, target)
    k = int(st.keep.sum())
    if st.s_y == 0 or k == 0:
        return [_to_raw(st, np.zeros(k), lam, elastic_net_param) for lam in reg_params]
    if elastic_net_param == 1.0:
        ws = l1_path(st.R, st.r, [lam / st.s_y for lam in reg_params])
    else:
        ws = [solve_standardized(st.R, st.r, lam / st.s_y, elastic_net_param) for lam in reg_params]
    return [_to_raw(st, w, lam, elastic_net_param) for w, lam in zip(ws, reg_params)]


def fit_linear(m: Moments, target: str, reg_param: float, elastic_net_param: float) -> LinearFit:
    """Fit one setting from moments."""
    return fit_path(m, target, [reg_param], elastic_net_param)[0]


def heldout_r2(fm: FoldMoments, fold: int, fit: LinearFit, target: str) -> float | None:
    """R² of ``fit`` on one fold's rows, from that fold's Gram matrix.

    The residual is a linear function of [1, x, y], so its sum of squares is
    a quadratic form of the fold's augmented Gram matrix.
    """
    g = fm.gram_of(fold)
    n = g[0, 0]
    if n <= 0:
        return None
    cols = list(fm.columns)
    yi = cols.index(target) + 1
    xi = [cols.index(f) + 1 for f in fit.features]
    shift = fm.shift
    # residual = y - b0 - x.b; with x = shift_x + dx, y = shift_y + dy:
    a = np.zeros(len(cols) + 1)
    a[0] = shift[yi - 1] - fit.intercept - float(fit.coefficients @ shift[[i - 1 for i in xi]])
    a[xi] = -fit.coefficients
    a[yi] += 1.0
    sse = float(a @ g @ a)
    sy, syy = g[0, yi], g[yi, yi]
    sst = syy - sy * sy / n
    if sst <= 0:
        return None
    return 1.0 - max(sse, 0.0) / sst


@dataclass(frozen=True)
class GridResult:
    settings: list[tuple[int, float, float, float | None]]  # grid_order, lambda, alpha, mean_r2
    best: int
    fold_scores: dict[tuple[int, int], float | None]


def grid_search(
    fm: FoldMoments,
    target: str,
    reg_params=REG_PARAMS,
    elastic_net_params=ELASTIC_NET_PARAMS,
) -> GridResult:
    """Mean held-out R² of every (lambda, alpha) over the folds of ``fm``.

    The best setting is the highest mean R², the earliest in grid order on ties.
    """
    settings = []
    fold_scores: dict[tuple[int, int], float | None] = {}
    fits = {}
    for f in fm.folds:
        train = fm.without(f)
        for alpha in elastic_net_params:
            for lam, fit in zip(reg_params, fit_path(train, target, list(reg_params), alpha)):
                fits[(lam, alpha, f)] = fit
    order = 0
    for lam in reg_params:
        for alpha in elastic_net_params:
            scores = []
            for f in fm.folds:
                s = heldout_r2(fm, f, fits[(lam, alpha, f)], target)
                fold_scores[(order, f)] = s
                scores.append(s)
            valid = [s for s in scores if s is not None and np.isfinite(s)]
            mean = float(np.mean(valid)) if len(valid) == len(scores) and valid else None
            settings.append((order, float(lam), float(alpha), mean))
            order += 1
    best = max(
        (s for s in settings if s[3] is not None),
        key=lambda s: (s[3], -s[0]),
        default=settings[0],
    )[0]
    return GridResult(settings, best, fold_scores)


def coefficients_frame(spark: SparkSession, fit: LinearFit, positions: dict[str, int] | None = None) -> DataFrame:
    """One row per predictor: position, feature, coefficient, intercept."""
    rows = [
        ((positions or {}).get(f, i), f, float(b), float(fit.intercept))
        for i, (f, b) in enumerate(zip(fit.features, fit.coefficients))
    ]
    return local_frame(spark, rows, "position int, feature string, coefficient double, intercept double")
