"""Regression: hand-worked fixtures, brute-force solvers and Spark ML cross-checks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tclens.operators.moments import fold_moments, fold_moments_of_array
from tclens.operators import regression
from tclens.operators.regression import REG_PARAMS, fit_linear, grid_search, l1_path, optimality_gap, solve_standardized
from tclens.plans import models
from tclens.plans.study import Study
from tclens.sources.tables import analysis_rows, spec_from_schema


def brute_force_elastic_net(R, r, e, alpha, sweeps=200000, tol=1e-15):
    """Plain coordinate descent run to exhaustion, as an independent reference."""
    w = np.zeros(len(r))
    l1, l2 = e * alpha, e * (1 - alpha)
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(len(r)):
            u = r[j] - R[j] @ w + R[j, j] * w[j]
            new = np.sign(u) * max(abs(u) - l1, 0.0) / (R[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return w


def objective(R, r, e, alpha, w):
    return 0.5 * w @ R @ w - r @ w + e * alpha * np.abs(w).sum() + 0.5 * e * (1 - alpha) * w @ w


def test_line_fixture(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 5.0, 3.0), (2, 2.0, 5.0, 5.0), (3, 3.0, 5.0, 7.0), (4, 4.0, 5.0, 9.0)],
        "sample_id long, a double, k double, critical_temp double",
    )
    spec = spec_from_schema(df, "line")
    m = fold_moments(analysis_rows(df, spec), spec.numeric).of()
    ridge = fit_linear(m, "critical_temp", 1.0, 0.0)
    assert ridge.coefficients == pytest.approx([1.381966, 0.0], abs=1e-6)
    assert ridge.intercept == pytest.approx(2.545085, abs=1e-6)
    lasso = fit_linear(m, "critical_temp", 1.0, 1.0)
    assert lasso.coefficients == pytest.approx([1.105573, 0.0], abs=1e-6)
    assert lasso.intercept == pytest.approx(3.236068, abs=1e-6)


def test_target_first_keeps_names(spark):
    df = spark.createDataFrame(
        [(1, 3.0, 5.0, 1.0), (2, 5.0, 5.0, 2.0), (3, 7.0, 5.0, 3.0), (4, 9.0, 5.0, 4.0)],
        "sample_id long, critical_temp double, k double, a double",
    )
    spec = spec_from_schema(df, "target_first")
    assert spec.predictors == ("k", "a")
    m = fold_moments(analysis_rows(df, spec), spec.numeric).of()
    fit = fit_linear(m, "critical_temp", 1.0, 0.0)
    assert dict(zip(fit.features, fit.coefficients)) == pytest.approx({"k": 0.0, "a": 1.381966}, abs=1e-6)


@pytest.mark.parametrize("seed", [0, 1, 2])
@pytest.mark.parametrize("alpha", [0.5, 1.0])
def test_homotopy_matches_brute_force(seed, alpha):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(200, 12))
    x[:, 5] = x[:, 4] * 0.98 + 0.02 * rng.normal(size=200)  # strongly collinear pair
    y = x @ rng.normal(size=12) + rng.normal(size=200)
    z = (x - x.mean(0)) / x.std(0)
    R = z.T @ z / len(z)
    r = z.T @ ((y - y.mean()) / y.std()) / len(z)
    for e in [1e-3, 1e-2, 0.1, 0.4]:
        w = solve_standardized(R, r, e, alpha)
        ref = brute_force_elastic_net(R, r, e, alpha)
        assert objective(R, r, e, alpha, w) <= objective(R, r, e, alpha, ref) + 1e-12
        assert w == pytest.approx(ref, abs=1e-6)


def test_lasso_path_shares_one_homotopy():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(100, 6))
    y = x[:, 0] - 2 * x[:, 2] + rng.normal(size=100)
    z = (x - x.mean(0)) / x.std(0)
    R, r = z.T @ z / 100, z.T @ ((y - y.mean()) / y.std()) / 100
    targets = [0.5, 0.01, 0.1]
    path = l1_path(R, r, targets)
    for t, w in zip(targets, path):
        assert w == pytest.approx(solve_standardized(R, r, t, 1.0), abs=1e-12)


def standardized(x, y):
    keep = x.std(axis=0) > 0
    z = (x[:, keep] - x[:, keep].mean(axis=0)) / x[:, keep].std(axis=0)
    return z.T @ z / len(z), z.T @ ((y - y.mean()) / y.std()) / len(z)


def accelerated_descent(Q, r, l1, steps=60_000):
    """Proximal gradient steps with momentum and restarts, as an independent reference."""
    size = 1.0 / np.linalg.eigvalsh(Q)[-1]
    w = ahead = np.zeros(len(r))
    t = 1.0
    for _ in range(steps):
        moved = ahead + size * (r - Q @ ahead)
        new = np.sign(moved) * np.maximum(np.abs(moved) - size * l1, 0.0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        if (ahead - new) @ (new - w) > 0:
            t_new = 1.0
        ahead = new + (t - 1) / t_new * (new - w)
        w, t = new, t_new
    return w


def test_near_singular_table_is_solved_to_a_proven_gap(data_root):
    """More predictors than rows in every training set, many of them tied: all settings of the grid have their optimum."""
    folder = f"{data_root}/sf0.001"
    left = pd.read_parquet(f"{folder}/descriptors.parquet").drop_duplicates("sample_id")
    right = pd.read_parquet(f"{folder}/compositions.parquet").drop_duplicates("sample_id").drop(columns=["critical_temp", "material"])
    both = left.merge(right, on="sample_id")
    names = [c for c in both.columns if c != "sample_id"]
    values = both[names].to_numpy(dtype=float)
    fine = np.isfinite(values).all(axis=1)
    values, folds = values[fine], (both.sample_id[fine] % 5).to_numpy()
    at = names.index("critical_temp")
    others = [i for i in range(len(names)) if i != at]
    for fold in range(5):
        train, test = values[folds != fold], values[folds == fold]
        Q, r = standardized(train[:, others], train[:, at])
        spread = train[:, at].std()
        for reg_param in REG_PARAMS:
            for alpha in (0.5, 1.0):
                e = reg_param / spread
                w = solve_standardized(Q, r, e, alpha)
                ridged = Q + e * (1 - alpha) * np.eye(len(r))
                assert optimality_gap(ridged, r, e * alpha, w) <= 1e-10
                if fold == 1 and alpha == 0.5 and reg_param >= 0.1:
                    assert w == pytest.approx(accelerated_descent(ridged, r, e * alpha), abs=1e-6)
    result = grid_search(fold_moments_of_array(values, names, folds), "critical_temp")
    assert len(result.settings) == 15 and all(np.isfinite(s[3]) for s in result.settings)


def test_tied_predictors_share_their_weight():
    r = np.random.default_rng(8)
    x = r.normal(size=(50, 5))
    x = np.column_stack([x, x[:, 0], -x[:, 1]])
    Q, c = standardized(x, 2 * x[:, 0] + x[:, 1] + 0.1 * r.normal(size=50))
    for l1 in (1e-4, 0.01, 0.3):
        w = solve_standardized(Q, c, l1, 1.0)
        assert w[5] == pytest.approx(w[0], abs=1e-8) and w[6] == pytest.approx(-w[1], abs=1e-8)
        assert optimality_gap(Q, c, l1, w) <= 1e-12


def test_both_solvers_agree(monkeypatch):
    r = np.random.default_rng(9)
    x = r.normal(size=(80, 20)) @ r.normal(size=(20, 20))
    Q, c = standardized(x, x[:, :4].sum(axis=1) + r.normal(size=80))
    targets = [0.3, 0.01, 1e-3, 1e-5]
    path = l1_path(Q, c, targets)
    monkeypatch.setattr(regression, "_homotopy", lambda Q, r, targets: [None] * len(targets))
    for w, own in zip(path, l1_path(Q, c, targets)):
        assert own == pytest.approx(w, abs=1e-7)


def _descriptor_frame(sf001):
    pdf = pd.read_parquet(f"{sf001}/descriptors.parquet").drop_duplicates("sample_id")
    values = pdf.drop(columns=["sample_id"]).to_numpy(dtype=float)
    return pdf[np.isfinite(values).all(axis=1)].reset_index(drop=True)


def test_ridge_matches_spark_ml(spark, sf001):
    study = Study.descriptors(spark, sf001)
    fit = fit_linear(study.moments, study.target, 0.1, 0.0)
    data = VectorAssembler(inputCols=list(study.predictors), outputCol="features").transform(study.rows)
    ml = LinearRegression(labelCol=study.target, regParam=0.1, elasticNetParam=0.0, solver="normal").fit(data)
    assert np.asarray(fit.coefficients) == pytest.approx(ml.coefficients.toArray(), rel=1e-6, abs=1e-8)
    assert fit.intercept == pytest.approx(ml.intercept, rel=1e-6)


def test_lasso_matches_spark_ml_tightly_converged(spark, sf001):
    study = Study.compositions(spark, sf001)
    fit = fit_linear(study.moments, study.target, 1.0, 1.0)
    data = VectorAssembler(inputCols=list(study.predictors), outputCol="features").transform(study.rows)
    ml = LinearRegression(labelCol=study.target, regParam=1.0, elasticNetParam=1.0, tol=1e-14, maxIter=5000).fit(data)
    assert np.asarray(fit.coefficients) == pytest.approx(ml.coefficients.toArray(), abs=1e-4)


def test_grid_search_matches_per_fold_refits(sf001):
    pdf = _descriptor_frame(sf001)
    cols = [c for c in pdf.columns if c != "sample_id"]
    x = pdf[cols].to_numpy(dtype=float)
    folds = (pdf["sample_id"] % 5).to_numpy()
    fm = fold_moments_of_array(x, cols, folds)
    result = grid_search(fm, "critical_temp", [0.01, 0.1], [0.0, 1.0])
    yi = cols.index("critical_temp")
    xi = [i for i in range(len(cols)) if i != yi]
    for order, lam, alpha, mean_r2 in result.settings:
        scores = []
        for f in range(5):
            train = fold_moments_of_array(x[folds != f], cols).of()
            fit = fit_linear(train, "critical_temp", lam, alpha)
            test = x[folds == f]
            pred = fit.intercept + test[:, xi] @ fit.coefficients
            y = test[:, yi]
            scores.append(1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum())
        assert mean_r2 == pytest.approx(float(np.mean(scores)), abs=1e-9)


def test_report_picks_best_setting_and_ranks(spark, sf001):
    study = Study.descriptors(spark, sf001)
    report = models.regression_report(study)
    grid = report.grid.orderBy("grid_order").collect()
    assert len(grid) == 15
    assert [(g.reg_param, g.elastic_net_param) for g in grid[:3]] == [(0.001, 0.0), (0.001, 0.5), (0.001, 1.0)]
    best = max(grid, key=lambda g: (g.mean_r2, -g.grid_order))
    assert [g.grid_order for g in grid if g.best] == [best.grid_order]
    rows = report.coefficients.orderBy("rank").collect()
    assert len(rows) == len(study.predictors)
    assert rows[0].reg_param == best.reg_param and rows[0].mean_r2 == pytest.approx(best.mean_r2)
    mags = [abs(r.coefficient) for r in rows]
    assert mags == sorted(mags, reverse=True)


def test_r2_and_cv_scores(spark, sf001):
    pdf = _descriptor_frame(sf001)
    r2 = models.r2_score_descriptors(spark, sf001).first()
    assert r2.n == len(pdf)
    preds = models.predict_descriptors(spark, sf001).toPandas()
    y, p = preds["critical_temp"].to_numpy(), preds["prediction"].to_numpy()
    assert r2.r2 == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-12)
    folds = models.cv_score_by_fold(spark, sf001).orderBy("fold").collect()
    assert sum(f.n_test for f in folds) == len(pdf)
    assert all(f.n_train + f.n_test == len(pdf) for f in folds)


def test_constant_target_gives_null_r2(spark):
    df = spark.createDataFrame(
        [(i, float(i), float(i % 3), 7.0) for i in range(1, 21)], "sample_id long, a double, b double, critical_temp double"
    )
    spec = spec_from_schema(df, "flat")
    fm = fold_moments(analysis_rows(df, spec), spec.numeric, df["sample_id"] % 5)
    result = grid_search(fm, "critical_temp", [0.1], [0.0])
    assert result.settings[0][3] is None
    fit = fit_linear(fm.of(), "critical_temp", 0.1, 0.0)
    assert list(fit.coefficients) == [0.0, 0.0] and fit.intercept == pytest.approx(7.0)


@pytest.mark.parametrize("partitions", ["100", "300"])
def test_moments_merge_paths_agree(spark, sf001, partitions):
    study = Study.descriptors(spark, sf001)
    flat = study.fold_moments
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        tree = Study.descriptors(spark, sf001).fold_moments
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert tree.folds == flat.folds
    assert np.allclose(tree.gram, flat.gram, rtol=1e-12, atol=1e-9)
    assert (tree.mins == flat.mins).all() and (tree.maxs == flat.maxs).all()
