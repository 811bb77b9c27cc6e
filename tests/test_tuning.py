"""Tuning of caller-supplied regressors, against the one-pass grid search and plain refits."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder

from tclens.plans.models import grid_search_of
from tclens.plans.study import Study
from tclens.plans.tuning import Candidate, tune, tune_caller_regressors
from tclens.sources.tables import spec_from_schema


def r2(frame, prediction):
    """Mean over folds of the held-out R²."""
    scores = []
    for _, fold in frame.groupby("fold"):
        y, p = fold.critical_temp, fold[prediction]
        scores.append(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    return float(np.mean(scores))


def test_ridge_agrees_with_the_one_pass_grid_and_trees_do_better(spark, sf001):
    study = Study.descriptors(spark, sf001)
    ridge = LinearRegression(elasticNetParam=0.0, solver="normal")
    tree = DecisionTreeRegressor(seed=1, predictionCol="own_name")
    tuned = tune(
        study,
        [
            Candidate("ridge", ridge, ParamGridBuilder().addGrid(ridge.regParam, [0.001, 0.1, 1.0]).build()),
            Candidate("tree", tree, ParamGridBuilder().addGrid(tree.maxDepth, [2, 8]).build()),
        ],
    )
    grid = tuned.grid.toPandas()
    one_pass = {lam: score for _, lam, alpha, score in grid_search_of(study).settings if alpha == 0.0}
    ridge_scores = grid[grid.regressor == "ridge"].mean_r2.tolist()
    assert ridge_scores == pytest.approx([one_pass[lam] for lam in (0.001, 0.1, 1.0)], abs=1e-6)
    assert grid.setting.tolist()[3:] == ["maxDepth=2", "maxDepth=8"] and grid.groupby("regressor").best.sum().tolist() == [1, 1]
    rows = tuned.held_out.toPandas()
    assert len(rows) == study.rows.count() and (rows.fold == rows.sample_id % 5).all()
    for name in ("ridge", "tree"):
        assert r2(rows, f"{name}_prediction") == pytest.approx(grid[(grid.regressor == name) & grid.best].mean_r2.iloc[0], abs=1e-9)
    assert tuned.best == "tree" and tuned.model.depth > 2


def test_few_rows(spark):
    def study(rows):
        frame = spark.createDataFrame(rows, "sample_id long, number_of_elements int, critical_temp double")
        return Study(spark, frame, spec_from_schema(frame, "few"))

    candidates = [Candidate("line", LinearRegression())]
    assert tune(study([]), candidates).held_out.count() == 0
    one_fold = tune(study([(5, 1, 2.0), (10, 2, 3.0)]), candidates)
    assert [r.line_prediction for r in one_fold.held_out.collect()] == [None, None] and one_fold.model is None
    constant = tune(study([(i, i, 2.0) for i in range(10)]), candidates)
    assert [r.line_prediction for r in constant.held_out.collect()] == [2.0] * 10
    assert constant.grid.first().mean_r2 is None


def test_registered_job(spark, data_root):
    rows = tune_caller_regressors(spark, f"{data_root}/sf0.001")
    assert rows.columns == ["sample_id", "fold", "critical_temp", "ridge_prediction", "tree_prediction"]
    assert rows.where("ridge_prediction IS NULL OR tree_prediction IS NULL").count() == 0
