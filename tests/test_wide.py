"""Components of very wide tables against the exact fit."""

import numpy as np
import pytest

from tclens.operators.wide import wide_pca
from tclens.plans.components import pca_of
from tclens.plans.features import sparse_rows
from tclens.plans.study import Study


@pytest.mark.parametrize("table", ["descriptors", "compositions"])
def test_agrees_with_the_exact_fit(spark, sf001, table):
    study = getattr(Study, table)(spark, sf001)
    rows = sparse_rows(study).cache()
    own, exact = wide_pca(rows, len(study.predictors), 5), pca_of(study, 5)
    assert own.eigenvalues == pytest.approx(exact.eigenvalues[:5], rel=1e-7)
    assert own.ratio == pytest.approx(exact.ratio, rel=1e-7)
    assert own.components == pytest.approx(exact.components, abs=1e-5)


def test_twenty_thousand_columns(spark):
    # Made-up rows of some 40 entries; columns 0 to 9 are measured together in every third row.
    width, n = 20_000, 500
    r = np.random.default_rng(6)
    dense = np.zeros((n, width))
    dense[::3, :10] = 1.0
    for row in dense:
        row[r.choice(np.arange(10, width), 30, replace=False)] = r.uniform(1, 2, 30)
    sparse = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in dense]
    fit = wide_pca(spark.createDataFrame(sparse, "positions array<int>, values array<double>").cache(), width, 2)
    std = dense.std(axis=0, ddof=1)
    z = (dense - dense.mean(axis=0))[:, std > 0] / std[std > 0]
    values, vectors = np.linalg.eigh(z @ z.T / (n - 1))
    assert fit.eigenvalues == pytest.approx(values[::-1][:2], rel=1e-7)
    first = z.T @ vectors[:, -1]
    assert abs(first @ fit.components[std > 0, 0]) == pytest.approx(np.linalg.norm(first), rel=1e-6)


def test_too_few_rows_or_columns(spark):
    rows = spark.createDataFrame([([0], [1.0]), ([0], [2.0])], "positions array<int>, values array<double>")
    with pytest.raises(ValueError):
        wide_pca(rows.limit(0), 3, 1)
    with pytest.raises(ValueError):
        wide_pca(rows, 3, 2)
    assert wide_pca(rows, 3, 1).components[:, 0].tolist() == pytest.approx([1.0, 0.0, 0.0])
