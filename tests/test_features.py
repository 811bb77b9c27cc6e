"""Feature jobs and ranked outputs: laws and invariance to partitioning."""

import numpy as np
import pandas as pd
import pytest

from tclens.plans import exploration, features, models
from tclens.plans.study import Study


def _analysis(sf001):
    pdf = pd.read_parquet(f"{sf001}/descriptors.parquet").drop_duplicates()
    values = pdf.drop(columns=["sample_id"]).to_numpy(dtype=float)
    return pdf[np.isfinite(values).all(axis=1)].reset_index(drop=True)


def test_assembled_vectors_keep_table_order(spark, sf001):
    pdf = _analysis(sf001).set_index("sample_id")
    got = {r.sample_id: r.features for r in features.assemble_features_descriptors(spark, sf001).collect()}
    assert set(got) == set(pdf.index)
    some = next(iter(got))
    assert got[some] == pytest.approx(pdf.loc[some].drop("critical_temp").to_numpy(dtype=float).tolist())


def test_standardized_values_have_unit_deviation(spark, sf001):
    z = features.standardize_descriptors(spark, sf001).toPandas()
    stats = z.groupby("position")["z"].agg(["mean", "std"])
    assert stats["mean"].abs().max() < 1e-9
    assert np.allclose(stats["std"], 1.0, atol=1e-9)


def test_minmax_values_within_unit_interval(spark, sf001):
    s = features.minmax_scale_descriptors(spark, sf001).toPandas()
    assert s["scaled"].between(0.0, 1.0).all()
    assert (s.groupby("position")["scaled"].max() == 1.0).all()


def test_density_counts_add_up(spark, sf001):
    n = len(_analysis(sf001))
    grid = exploration.feature_target_density_descriptors(spark, sf001).toPandas()
    assert grid.groupby("feature")["n"].sum().to_dict() == {f: n for f in exploration.DENSITY_FEATURES}


def test_regularization_path_and_scaled_coefficients(spark, sf001):
    path = models.regularization_path_descriptors(spark, sf001).toPandas()
    nonzero = path.assign(nz=path["coefficient"] != 0).groupby("reg_param")["nz"].sum()
    assert list(nonzero.sort_index()) == sorted(nonzero, reverse=True)
    scaled = models.standardized_coefficients_descriptors(spark, sf001).toPandas().sort_values("rank")
    assert np.allclose(scaled["scaled"], scaled["coefficient"] * scaled["std"])
    assert (np.diff(scaled["scaled"].abs().to_numpy()) <= 0).all()


def test_results_ignore_partitioning(spark, sf001):
    study = Study.descriptors(spark, sf001)
    shuffled = Study(spark, study.table.repartition(13), study.spec)
    a = models.fit_study(study, 0.1, 0.5)
    b = models.fit_study(shuffled, 0.1, 0.5)
    assert np.asarray(a.coefficients) == pytest.approx(np.asarray(b.coefficients), rel=1e-9, abs=1e-12)
    assert study.fold_moments.folds == shuffled.fold_moments.folds


def test_folds_are_disjoint_and_complete(spark, sf001):
    folds = models.kfold_assign(spark, sf001).toPandas()
    assert folds["sample_id"].is_unique
    assert set(folds["fold"]) <= set(range(5))
    assert len(folds) == len(_analysis(sf001))


def test_exploration_run_writes_side_outputs(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="tclens-explore-")
    study = Study.descriptors(spark, sf001)
    box = exploration.explore(study, out).toPandas().set_index("number_of_elements")
    rows = study.rows.select("number_of_elements", "critical_temp").toPandas()
    for g, part in rows.groupby("number_of_elements"):
        q1, med, q3 = np.percentile(part["critical_temp"], [25, 50, 75])
        assert box.loc[g, "n"] == len(part)
        assert (box.loc[g, "q1"], box.loc[g, "median"], box.loc[g, "q3"]) == pytest.approx((q1, med, q3))
    mass = spark.read.parquet(f"{out}/correlation_atomic_mass")
    assert mass.count() == 100
    assert spark.read.parquet(f"{out}/correlation_electron_affinity").count() == 100
    grids = spark.read.parquet(f"{out}/feature_target_density").toPandas()
    assert grids.groupby("feature")["n"].sum().to_dict() == {f: len(rows) for f in exploration.DENSITY_FEATURES}
