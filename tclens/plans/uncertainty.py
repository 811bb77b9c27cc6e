"""How certain the coefficients of a ridge model are when many rows measure the same thing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import trim_blank
from tclens.operators.moments import fold_moments
from tclens.operators.regression import fit_linear
from tclens.plans.study import Study
from tclens.sources import tables
from tclens.sources.local import local_frame

# A light ridge penalty, the best of the study's grid on the descriptors.
REG_PARAM = 0.001
GROUPS = 20


def coefficient_uncertainty(study: Study, members: DataFrame, member: str, groups: int = GROUPS) -> DataFrame:
    """Ridge coefficients with standard errors from leaving out one group of rows after the other.

    ``members`` (the study's key, ``member``) says which rows belong together,
    such as measurements of one formula; rows without a member are left out. A
    member's rows share the group of its smallest key, so their common errors
    stay in one group and widen the standard error as they should. All fits come
    from one pass over the rows. With a single group there is no standard error.
    """
    inner = study.project().join(members, study.key)
    group = inner.groupBy(member).agg(F.pmod(F.min(study.key), F.lit(groups)).cast("int").alias("_group"))
    rows = study.rows.join(inner.join(group, member).select(study.key, "_group"), study.key)
    moments = fold_moments(rows, study.spec.numeric, F.col("_group"))
    schema = "position int, feature string, coefficient double, std_error double, t_value double"
    if not moments.folds:
        return local_frame(study.spark, [], schema)
    fit = fit_linear(moments.of(), study.target, REG_PARAM, 0.0)
    n = len(moments.folds)
    errors = [None] * len(fit.features)
    if n > 1:
        left_out = np.array([fit_linear(moments.without(g), study.target, REG_PARAM, 0.0).coefficients for g in moments.folds])
        errors = np.sqrt((n - 1) / n * ((left_out - left_out.mean(axis=0)) ** 2).sum(axis=0)).tolist()
    found = [(i, f, float(b), e, float(b) / e if e else None) for i, (f, b, e) in enumerate(zip(fit.features, fit.coefficients, errors))]
    return local_frame(study.spark, found, schema)


def coefficient_uncertainty_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which descriptors have a reliable effect on critical temperature, given that formulas are measured repeatedly."""
    formulas = tables.read_table(spark, data_dir, "compositions").select(tables.KEY, trim_blank(F.col("material")).alias("material"))
    return coefficient_uncertainty(Study.descriptors(spark, data_dir), formulas.where("material <> ''").distinct(), "material")
