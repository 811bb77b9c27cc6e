"""Principal components of standardized predictors.

The covariance of standardized predictors is their correlation matrix, which
comes from the distributed moments; its p x p eigen-decomposition runs on the
driver, as in Spark ML's ``PCA``. Scores are a code-generated linear
expression evaluated on the executors next to the rows.

A component's sign is arbitrary; it is fixed so that its largest absolute
loading is positive (the earliest predictor on ties), and scores follow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tclens.functions.columns import sql_balanced, sql_double, sql_name
from tclens.operators.moments import Moments
from tclens.sources.local import local_frame


@dataclass(frozen=True)
class PcaFit:
    features: tuple[str, ...]
    mean: np.ndarray
    std: np.ndarray  # sample standard deviations; 0 for constant predictors
    components: np.ndarray  # p x k, columns are unit loadings
    eigenvalues: np.ndarray  # all p, decreasing
    k: int

    @property
    def ratio(self) -> np.ndarray:
        total = float(self.eigenvalues.sum())
        return self.eigenvalues[: self.k] / total if total > 0 else np.full(self.k, np.nan)

    @property
    def total_ratio(self) -> float:
        return float(self.ratio.sum())

    def score_sql(self, component: int) -> str:
        """Standardized predictors dot one component, as SQL text."""
        terms = [
            f"(CAST({sql_name(f)} AS DOUBLE) - {sql_double(m)}) / {sql_double(s)} * {sql_double(v)}"
            for f, m, s, v in zip(self.features, self.mean, self.std, self.components[:, component])
            if v != 0.0 and s != 0
        ]
        return sql_balanced("+", terms) if terms else "0.0D"

    def score(self, component: int) -> Column:
        """Standardized predictors dot one component, evaluated on the executors (code-generated)."""
        return F.expr(self.score_sql(component))


def orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest absolute entry is positive (earliest on ties)."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def fit_pca(m: Moments, k: int) -> PcaFit:
    """Top ``k`` components of the standardized predictors described by ``m``."""
    p = len(m.columns)
    if k > p:
        raise ValueError(f"k = {k} exceeds the number of predictors ({p})")
    corr = np.nan_to_num(m.corr(), nan=0.0)  # constant predictors standardize to 0
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(-values, kind="stable")
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order[:k]]
    vectors[m.std(ddof=1) == 0] = 0.0  # a constant predictor has no part in a component, not a rounding error
    vectors = orient(vectors)
    return PcaFit(m.columns, m.mean, m.std(ddof=1), vectors, values, k)


def scores(rows: DataFrame, fit: PcaFit, keep: list[str]) -> DataFrame:
    """``keep`` columns plus pc_0 .. pc_{k-1} for every row."""
    return rows.selectExpr(*[sql_name(c) for c in keep], *[f"{fit.score_sql(i)} AS pc_{i}" for i in range(fit.k)])


def score_columns(fit: PcaFit) -> list[Column]:
    """pc_0 .. pc_{k-1} as expressions over the predictor columns."""
    return [fit.score(i).alias(f"pc_{i}") for i in range(fit.k)]


def loadings_frame(spark: SparkSession, fit: PcaFit) -> DataFrame:
    """(component, position, feature, loading) for every component and predictor."""
    data = [
        (c, i, f, float(fit.components[i, c]))
        for c in range(fit.k)
        for i, f in enumerate(fit.features)
    ]
    return local_frame(spark, data, "component int, position int, feature string, loading double")


def variance_frame(spark: SparkSession, fit: PcaFit) -> DataFrame:
    data = [(c, float(r)) for c, r in enumerate(fit.ratio)]
    return local_frame(spark, data, "component int, ratio double")


def rank_loadings(loadings: DataFrame) -> DataFrame:
    """Rank within each component by |loading| descending, then position (small p x k table)."""
    w = Window.partitionBy("component").orderBy(F.abs("loading").desc(), F.col("position"))
    return loadings.withColumn("rank", F.row_number().over(w))
