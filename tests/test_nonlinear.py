"""Kernel ridge regression against a plain fit on the same features, an exact kernel and the linear model."""

import numpy as np
import pandas as pd
import pytest

from tclens.operators.kernel import FourierFeatures
from tclens.operators.moments import ColumnStats
from tclens.plans.models import cv_scores
from tclens.plans.nonlinear import fold_scores, kernel_predictions, nonlinear_regression_descriptors
from tclens.plans.study import Study
from tclens.sources.tables import spec_from_schema


def test_features_approximate_the_gaussian_kernel():
    x = np.random.default_rng(1).normal(size=(40, 6))
    stats = ColumnStats(tuple("abcdef"), 40, x.mean(axis=0), x.std(axis=0), x.min(axis=0), x.max(axis=0))
    features = FourierFeatures.draw(stats, directions=40_000, widths=(1.0,))
    cosines = features(x)[:, 6:]
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    distance = ((z[:, None] - z[None]) ** 2).sum(axis=2)
    assert cosines @ cosines.T / 40_000 == pytest.approx(np.exp(-distance / 12), abs=0.03)


def test_beats_the_best_linear_model_on_the_same_folds(spark, sf001):
    study = Study.descriptors(spark, sf001)
    predicted = nonlinear_regression_descriptors(spark, sf001)
    linear = [r.r2 for r in cv_scores(study, 0.001, 0.0).collect()]
    own = [r.r2 for r in fold_scores(predicted, study.target).collect()]
    assert len(own) == 5 and np.mean(own) > np.mean(linear) + 0.02
    rows = predicted.toPandas()
    assert len(rows) == study.rows.count() and np.isfinite(rows.prediction).all() and (rows.fold == rows.sample_id % 5).all()


def made_up(spark, changed=None):
    """Samples whose target is a curve; ``changed`` replaces the targets of fold 2."""
    r = np.random.default_rng(3)
    table = pd.DataFrame({"sample_id": np.arange(300), "In": r.uniform(-3, 3, 300), "flat": 1.0})
    table["critical_temp"] = np.sin(2 * table.In) + 0.01 * r.normal(size=300)
    if changed is not None:
        table.loc[table.sample_id % 5 == 2, "critical_temp"] = changed
    frame = spark.createDataFrame(table)
    return Study(spark, frame, spec_from_schema(frame, "made_up"))


def test_no_prediction_knows_its_own_fold(spark):
    plain = kernel_predictions(made_up(spark)).toPandas().set_index("sample_id").sort_index()
    changed = kernel_predictions(made_up(spark, 99.0)).toPandas().set_index("sample_id").sort_index()
    own = plain.index % 5 == 2
    assert changed.prediction[own].to_numpy() == pytest.approx(plain.prediction[own].to_numpy(), abs=1e-9)
    assert abs(changed.prediction[~own] - plain.prediction[~own]).max() > 1
    assert abs(plain.prediction - plain.critical_temp).mean() < 0.1


def test_single_fold_and_empty_table(spark):
    frame = spark.createDataFrame([(5, 1.0, 2.0), (10, 2.0, 3.0)], "sample_id long, x double, critical_temp double")
    spec = spec_from_schema(frame, "few")
    assert [r.prediction for r in kernel_predictions(Study(spark, frame, spec)).collect()] == [None, None]
    assert kernel_predictions(Study(spark, frame.limit(0), spec)).count() == 0
