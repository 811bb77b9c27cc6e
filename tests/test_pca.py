"""Principal components: the hand-worked pair, NumPy differential checks and laws."""

import numpy as np
import pandas as pd
import pytest

from tclens.operators.moments import fold_moments
from tclens.operators.pca import fit_pca, scores
from tclens.plans import components
from tclens.plans.study import Study
from tclens.sources.tables import analysis_rows, spec_from_schema


def test_pair_fixture(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 1.0, 0.0), (2, 2.0, 3.0, 0.0), (3, 3.0, 2.0, 0.0), (4, 4.0, 4.0, 0.0)],
        "sample_id long, a double, b double, critical_temp double",
    )
    spec = spec_from_schema(df, "pair")
    rows = analysis_rows(df, spec)
    m = fold_moments(rows, spec.predictors).of()
    assert m.corr()[0, 1] == pytest.approx(0.8)
    fit = fit_pca(m, 2)
    assert fit.ratio == pytest.approx([0.9, 0.1])
    assert fit.components[:, 0] == pytest.approx([0.707107, 0.707107], abs=1e-6)
    assert fit.components[:, 1] == pytest.approx([0.707107, -0.707107], abs=1e-6)
    pc0 = [r.pc_0 for r in scores(rows, fit, ["sample_id"]).orderBy("sample_id").collect()]
    assert pc0 == pytest.approx([-1.643168, 0.0, 0.0, 1.643168], abs=1e-6)


def test_k_larger_than_p_is_an_error(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 2.0, 1.0)], "sample_id long, a double, critical_temp double")
    spec = spec_from_schema(df, "tiny")
    with pytest.raises(ValueError):
        fit_pca(fold_moments(analysis_rows(df, spec), spec.predictors).of(), 2)


def test_descriptor_components_match_numpy(spark, sf001):
    study = Study.descriptors(spark, sf001)
    fit = components.pca_of(study)
    pdf = pd.read_parquet(f"{sf001}/descriptors.parquet").drop_duplicates("sample_id")
    x = pdf.drop(columns=["sample_id"]).to_numpy(dtype=float)
    x = x[np.isfinite(x).all(axis=1)][:, :-1]
    values, vectors = np.linalg.eigh(np.corrcoef(x, rowvar=False))
    order = np.argsort(-values)
    assert fit.eigenvalues[:5] == pytest.approx(values[order][:5], rel=1e-9)
    for i in range(5):
        v = vectors[:, order[i]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert fit.components[:, i] == pytest.approx(v, abs=1e-7)
    gram = fit.components.T @ fit.components
    assert gram == pytest.approx(np.eye(5), abs=1e-10)


def test_score_laws(spark, sf001):
    study = Study.descriptors(spark, sf001)
    fit = components.pca_of(study)
    pdf = components.pca_scores(study).toPandas()
    for i in range(5):
        col = pdf[f"pc_{i}"]
        assert col.mean() == pytest.approx(0.0, abs=1e-9)
        assert col.var(ddof=1) == pytest.approx(fit.eigenvalues[i], rel=1e-8)


def test_component_target_correlation_matches_scores(spark, sf001):
    study = Study.descriptors(spark, sf001)
    fit = components.pca_of(study)
    scored = scores(study.rows, fit, [study.target]).toPandas()
    got = {r.component: r.corr for r in components.component_target_correlation(spark, sf001).collect()}
    for i in range(5):
        assert got[i] == pytest.approx(np.corrcoef(scored[f"pc_{i}"], scored[study.target])[0, 1], abs=1e-9)


def test_density_counts_add_up(spark, sf001):
    study = Study.descriptors(spark, sf001)
    n = study.rows.count()
    grid = components.pca_density_2d(spark, sf001).toPandas()
    assert grid["n"].sum() == n
    assert grid["x_bin"].between(1, 20).all() and grid["y_bin"].between(1, 20).all()
    cube = components.pca_density_3d(spark, sf001).toPandas()
    assert cube.groupby("view")["n"].sum().to_dict() == {"0,1,2": n, "2,3,4": n}
    profile = components.component_target_profile(spark, sf001).toPandas()
    assert profile["n"].sum() == n and profile["bin"].between(1, 50).all()


def test_report_ranks_and_ratios(spark, sf001):
    report = components.pca_report_descriptors(spark, sf001).toPandas()
    assert len(report) == 5 * 81
    for _, part in report.groupby("component"):
        ordered = part.sort_values("rank")
        assert list(ordered["rank"]) == list(range(1, 82))
        mags = ordered["loading"].abs().to_numpy()
        assert (np.diff(mags) <= 1e-15).all()
        assert ordered["loading"].iloc[0] > 0
    assert report["total_ratio"].iloc[0] == pytest.approx(report.groupby("component")["ratio"].first().sum())


def test_no_analysis_rows_gives_empty_results(spark, odd_dir):
    assert components.pca_loadings_descriptors(spark, odd_dir).count() == 0
    assert components.pca_density_3d(spark, odd_dir).count() == 0


def test_maps_colour_by_any_column(spark, sf001):
    study = Study.descriptors(spark, sf001)
    by_count = components.score_density(study, [(0, 1)], 5, color="number_of_elements").toPandas()
    assert by_count["mean_number_of_elements"].between(1, 9).all()
    cube = components.pca_density_3d_compositions(spark, sf001).toPandas()
    n = Study.compositions(spark, sf001).rows.count()
    assert cube.groupby("view")["n"].sum().to_dict() == {"0,1,2": n, "2,3,4": n}
