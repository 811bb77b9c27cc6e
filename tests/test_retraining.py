"""Updating a stored model with changed rows, against sums computed anew."""

import numpy as np
import pandas as pd
import pytest

from tclens.functions.columns import all_finite
from tclens.plans.retraining import better_of, load_model, retrain, retrain_with_uploads, save_model, tuned, updated_moments
from tclens.plans.study import Study
from tclens.plans.uploads import merge_current
from tclens.sources.tables import spec_from_schema


def made_up(seed, ids, noise=0.1):
    """Made-up samples with two predictors, one of which has a large mean."""
    r = np.random.default_rng(seed)
    table = pd.DataFrame({"sample_id": ids, "In": r.normal(size=len(ids)), "b": 1e4 + r.normal(size=len(ids))})
    table["critical_temp"] = 3 * table.In - (table.b - 1e4) + noise * r.normal(size=len(ids))
    return table


def study_of(spark, table):
    frame = spark.createDataFrame(table)
    return Study(spark, frame, spec_from_schema(frame, "made_up"))


def same(a, b):
    return a.n == b.n and np.allclose(a.mean, b.mean, rtol=1e-12) and np.allclose(a.comoment, b.comoment, rtol=1e-6, atol=1e-6)


def test_updated_sums_equal_those_computed_anew(spark):
    study = study_of(spark, pd.concat([made_up(1, range(200)), made_up(1, range(200))[:9]]))
    changed = made_up(2, range(150, 260))
    changed.loc[3, "In"] = np.nan  # the sample's earlier row is gone, and the new one is not valid
    changed = spark.createDataFrame(changed)
    stored = tuned(study.fold_moments, study.target)
    removed = study.rows.join(changed.select("sample_id"), "sample_id", "left_semi")
    moments = updated_moments(stored.moments, changed.where(all_finite(study.spec.numeric)), removed, study.fold())
    anew = Study(spark, merge_current(study.table, changed), study.spec).fold_moments
    assert moments.folds == anew.folds
    for f in anew.folds:
        assert same(moments.of([f]), anew.of([f]))
    result = retrain(stored, study, changed)
    assert result.replaced and result.model.fit.coefficients == pytest.approx(tuned(anew, study.target).fit.coefficients, abs=1e-6)


def test_worse_model_is_refused(spark):
    good = study_of(spark, made_up(1, range(300)))
    stored = tuned(good.fold_moments, good.target)
    # A model of few, noisy samples, judged on the same rows as the stored one.
    noisy = tuned(study_of(spark, made_up(3, range(15), noise=20.0)).fold_moments, good.target)
    result = better_of(stored, noisy)
    assert not result.replaced and result.model is stored and result.stored_score > result.new_score
    assert better_of(noisy, stored).replaced and better_of(stored, stored).replaced


def test_column_that_becomes_constant_is_computed_anew(spark):
    table = made_up(1, range(50))
    table.loc[table.sample_id != 7, "b"] = 5.0
    study = study_of(spark, table)
    changed = spark.createDataFrame(table[table.sample_id == 7].assign(b=5.0))
    result = retrain(tuned(study.fold_moments, study.target), study, changed)
    assert bool(result.model.moments.of().constant[1]) and result.model.fit.coefficients[1] == 0.0


def test_stored_model_is_read_back(spark, tmp_path):
    study = study_of(spark, made_up(1, range(40)))
    model = tuned(study.fold_moments, study.target)
    save_model(spark, model, str(tmp_path / "m"))
    back = load_model(spark, str(tmp_path / "m"))
    assert back.fit.prediction()._jc.toString() == model.fit.prediction()._jc.toString()
    assert back.moments.folds == model.moments.folds and (back.moments.gram == model.moments.gram).all()


def test_registered_job(spark, sf001):
    rows = retrain_with_uploads(spark, sf001).collect()
    assert len(rows) == 81 and rows[0].replaced == (rows[0].new_r2 >= rows[0].stored_r2)
