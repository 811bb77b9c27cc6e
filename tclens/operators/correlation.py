"""Pearson correlation matrices in long form, from the distributed moments."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tclens.operators.moments import Moments
from tclens.sources.local import local_frame


def _value(x: float) -> float | None:
    return None if x is None or math.isnan(x) else float(x)


def correlation_frame(spark: SparkSession, m: Moments, names: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Every ordered pair with its correlation; null where either column is constant."""
    sub = m if names is None else m.select(list(names))
    c = sub.corr()
    cols = sub.columns
    data = [(a, b, _value(c[i, j])) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return local_frame(spark, data, "feature_a string, feature_b string, corr double")


def target_correlation_frame(spark: SparkSession, m: Moments, target: str) -> DataFrame:
    """Each predictor's correlation with the target, ranked by |corr| (nulls last, then position)."""
    c = m.corr()
    yi = m.columns.index(target)
    feats = [(i, f) for i, f in enumerate(m.columns) if f != target]
    data = [(pos, f, _value(c[i, yi])) for pos, (i, f) in enumerate(feats)]
    df = local_frame(spark, data, "position int, feature string, corr double")
    w = Window.orderBy(F.abs("corr").desc_nulls_last(), F.col("position"))
    return df.withColumn("rank", F.row_number().over(w))


def correlated_pairs_frame(spark: SparkSession, m: Moments, threshold: float = 0.9) -> DataFrame:
    """Pairs a before b with |corr| >= threshold; constant columns never pair."""
    c = m.corr()
    cols = m.columns
    iu = np.triu_indices(len(cols), 1)
    data = [
        (cols[i], cols[j], float(c[i, j]))
        for i, j in zip(*iu)
        if not math.isnan(c[i, j]) and abs(c[i, j]) >= threshold
    ]
    return local_frame(spark, data, "feature_a string, feature_b string, corr double")
