"""Regression jobs: single fits, predictions, cross-validation and the tuned report.

All fits of one job share a single distributed pass over the table (the
per-fold moments); the held-out scores come from each fold's own moments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tclens.functions.columns import sql_name
from tclens.operators.regression import (
    ELASTIC_NET_PARAMS,
    REG_PARAMS,
    GridResult,
    LinearFit,
    coefficients_frame,
    fit_linear,
    fit_path,
    grid_search,
    heldout_r2,
)
from tclens.plans.study import Study, empty_without_rows, require_rows
from tclens.session import new_output_dir
from tclens.sources.local import local_frame
from tclens.sources.tables import TableSpec

# Values closer to zero than this are reported as exact zeros on a lasso path.
PATH_ZERO = 1e-9


def fit_study(study: Study, reg_param: float, elastic_net_param: float) -> LinearFit:
    require_rows(study, 1)
    return fit_linear(study.moments, study.target, reg_param, elastic_net_param)


def _coefficients(study: Study, reg_param: float, elastic_net_param: float) -> DataFrame:
    return coefficients_frame(study.spark, fit_study(study, reg_param, elastic_net_param))


@empty_without_rows("position int, feature string, coefficient double, intercept double")
def ridge_fit_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (lambda 0.1) of critical temperature on all descriptors."""
    return _coefficients(Study.descriptors(spark, data_dir), 0.1, 0.0)


@empty_without_rows("position int, feature string, coefficient double, intercept double")
def lasso_fit_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (lambda 1) on the descriptors; most coefficients become zero."""
    return _coefficients(Study.descriptors(spark, data_dir), 1.0, 1.0)


@empty_without_rows("position int, feature string, coefficient double, intercept double")
def elastic_net_fit_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net (lambda 0.1, alpha 0.5) on the descriptors."""
    return _coefficients(Study.descriptors(spark, data_dir), 0.1, 0.5)


@empty_without_rows("position int, feature string, coefficient double, intercept double")
def ridge_fit_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (lambda 0.1) on element amounts."""
    return _coefficients(Study.compositions(spark, data_dir), 0.1, 0.0)


@empty_without_rows("position int, feature string, coefficient double, intercept double")
def lasso_fit_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (lambda 1) on element amounts."""
    return _coefficients(Study.compositions(spark, data_dir), 1.0, 1.0)


def predictions(study: Study, fit: LinearFit) -> DataFrame:
    """(key, target, prediction) for every analysis row, computed on the executors."""
    return study.project(F.col(study.target), fit.prediction().alias("prediction"))


@empty_without_rows("sample_id bigint, critical_temp double, prediction double")
def predict_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted critical temperature of every sample from the ridge model at lambda 0.1."""
    study = Study.descriptors(spark, data_dir)
    return predictions(study, fit_study(study, 0.1, 0.0))


def r2_frame(scored: DataFrame, target: str, prediction: str = "prediction") -> DataFrame:
    """One row: n and R² = 1 - SSE / SST, null when the target is constant."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(target) - F.col(prediction)) ** 2).alias("sse"),
        (F.var_pop(target) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        "n", F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2")
    )


@empty_without_rows("n bigint, r2 double", (0, None))
def r2_score_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training R² of the ridge model at lambda 0.1 on the descriptors."""
    study = Study.descriptors(spark, data_dir)
    return r2_frame(predictions(study, fit_study(study, 0.1, 0.0)), study.target)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation fold of every analysis sample of the descriptors."""
    study = Study.descriptors(spark, data_dir)
    return study.project(study.fold().alias("fold"))


def cv_scores(study: Study, reg_param: float, elastic_net_param: float) -> DataFrame:
    """Per fold: training and test sizes and the held-out R² of the fit on the other folds."""
    fm = study.fold_moments
    out = []
    for f in range(study.folds):
        n_test = int(fm.gram_of(f)[0, 0]) if f in fm.folds else 0
        n_train = int(sum(fm.gram_of(g)[0, 0] for g in fm.folds if g != f))
        r2 = None
        if n_test > 0 and n_train > 0:
            fit = fit_linear(fm.without(f), study.target, reg_param, elastic_net_param)
            r2 = heldout_r2(fm, f, fit, study.target)
        out.append((f, n_train, n_test, None if r2 is None else float(r2)))
    return local_frame(study.spark, out, "fold int, n_train bigint, n_test bigint, r2 double")


def cv_score_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out R² of ridge at lambda 0.1 on each of the five descriptor folds."""
    return cv_scores(Study.descriptors(spark, data_dir), 0.1, 0.0)


def grid_search_of(study: Study) -> GridResult:
    """The scores of all settings; without analysis rows every score is null and none is best."""
    if study.moments.n < 1:
        settings = [(lam, alpha) for lam in REG_PARAMS for alpha in ELASTIC_NET_PARAMS]
        return GridResult([(i, float(lam), float(alpha), None) for i, (lam, alpha) in enumerate(settings)], -1, {})
    return grid_search(study.fold_moments, study.target)


def grid_frame(spark: SparkSession, result: GridResult) -> DataFrame:
    data = [(o, lam, a, r2, o == result.best) for o, lam, a, r2 in result.settings]
    return local_frame(spark, 
        data, "grid_order int, reg_param double, elastic_net_param double, mean_r2 double, best boolean"
    )


def cv_grid_search_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated R² of every setting of the grid on the descriptors."""
    study = Study.descriptors(spark, data_dir)
    return grid_frame(spark, grid_search_of(study))


def cv_grid_search_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated R² of every setting of the grid on element amounts."""
    study = Study.compositions(spark, data_dir)
    return grid_frame(spark, grid_search_of(study))


@dataclass(frozen=True)
class RegressionReport:
    grid: DataFrame  # every setting with its mean R²
    coefficients: DataFrame  # the refitted best model, ranked
    model: LinearFit


def regression_report(study: Study, reg_params=REG_PARAMS, elastic_net_params=ELASTIC_NET_PARAMS) -> RegressionReport:
    """Tune by cross-validated R², refit the best setting on all rows, rank its coefficients."""
    require_rows(study, 1)
    result = grid_search(study.fold_moments, study.target, reg_params, elastic_net_params)
    order, lam, alpha, mean_r2 = result.settings[result.best]
    model = fit_study(study, lam, alpha)
    data = [
        (i, f, float(b), float(model.intercept), lam, alpha, mean_r2)
        for i, (f, b) in enumerate(zip(model.features, model.coefficients))
    ]
    coeffs = local_frame(study.spark, 
        data,
        "position int, feature string, coefficient double, intercept double, "
        "reg_param double, elastic_net_param double, mean_r2 double",
    )
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("position"))
    ranked = coeffs.select(F.row_number().over(w).alias("rank"), *coeffs.columns)
    return RegressionReport(grid_frame(study.spark, result), ranked, model)


REPORT_SCHEMA = (
    "rank int, position int, feature string, coefficient double, intercept double, "
    "reg_param double, elastic_net_param double, mean_r2 double"
)


def written_report(study: Study) -> RegressionReport:
    """The tuned report, with the scores of all settings written to ``grid`` in a new output folder."""
    report = regression_report(study)
    report.grid.write.parquet(f"{new_output_dir(study.spark, f'regression-{study.spec.name}')}/grid")
    return report


@empty_without_rows(REPORT_SCHEMA)
def regression_report_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned regression of critical temperature on the descriptors, coefficients ranked."""
    return written_report(Study.descriptors(spark, data_dir)).coefficients


@empty_without_rows(REPORT_SCHEMA)
def regression_report_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned regression on element amounts (the formula text is not a predictor)."""
    return written_report(Study.compositions(spark, data_dir)).coefficients


def on_common_scale(study: Study, report: RegressionReport) -> DataFrame:
    """The report's coefficients with ``scaled``, each times its predictor's sample deviation, ranked by that."""
    scales = [
        (f, float(s) if np.isfinite(s) else 0.0, float(m))
        for f, s, m in zip(study.predictors, study.predictor_moments.std(ddof=1), study.predictor_moments.mean)
    ]
    scaled = report.coefficients.drop("rank").join(local_frame(study.spark, scales, "feature string, std double, mean double"), "feature")
    scaled = scaled.withColumn("scaled", F.col("coefficient") * F.col("std"))
    return scaled.withColumn("rank", F.row_number().over(Window.orderBy(F.abs("scaled").desc(), F.col("position"))))


@empty_without_rows(REPORT_SCHEMA)
def regression_report_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned report of a fit on standardized descriptors, so that units do not decide the ranks.

    The penalty already weighs every predictor by its deviation. So the fit on
    standardized predictors predicts the same as that on the raw ones; its
    coefficients are theirs times the deviations, and its intercept is the
    prediction for a sample of mean values.
    """
    study = Study.descriptors(spark, data_dir)
    report = written_report(study)
    centre = report.model.intercept + float(np.dot(report.model.coefficients, study.predictor_moments.mean))
    return on_common_scale(study, report).select(
        "rank", "position", "feature", F.col("scaled").alias("coefficient"), F.lit(centre).alias("intercept"), "reg_param", "elastic_net_param", "mean_r2"
    )


@empty_without_rows(REPORT_SCHEMA.replace("intercept", "scaled double, intercept"))
def regression_report_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tuned model over descriptors and element amounts of the samples in both tables, ranked on a common scale.

    The temperature is the descriptor table's.
    """
    left, right = Study.descriptors(spark, data_dir), Study.compositions(spark, data_dir)
    elements = right.table.select(right.key, *[F.col(sql_name(c)) for c in right.predictors]).distinct()
    both = left.table.distinct().join(elements, left.key)
    spec = TableSpec("combined", left.key, left.target, left.predictors + right.predictors)
    study = Study(spark, both, spec)
    return on_common_scale(study, written_report(study)).select(
        "rank", "position", "feature", "coefficient", "scaled", "intercept", "reg_param", "elastic_net_param", "mean_r2"
    )


def regularization_path(study: Study, reg_params=REG_PARAMS, elastic_net_param: float = 1.0) -> DataFrame:
    """Coefficients of every predictor at each lambda, from one homotopy path."""
    require_rows(study, 1)
    fits = fit_path(study.moments, study.target, list(reg_params), elastic_net_param)
    data = [
        (float(fit.reg_param), i, f, 0.0 if abs(b) < PATH_ZERO else float(b))
        for fit in fits
        for i, (f, b) in enumerate(zip(fit.features, fit.coefficients))
    ]
    return local_frame(study.spark, data, "reg_param double, position int, feature string, coefficient double")


@empty_without_rows("reg_param double, position int, feature string, coefficient double")
def regularization_path_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients of every descriptor predictor at each lambda of the grid."""
    return regularization_path(Study.descriptors(spark, data_dir))


def standardized_coefficients(study: Study, reg_param: float, elastic_net_param: float) -> DataFrame:
    """Coefficients times the predictor's sample deviation, ranked by magnitude."""
    fit = fit_study(study, reg_param, elastic_net_param)
    std = study.predictor_moments.std(ddof=1)
    data = [
        (i, f, float(b), float(s), float(b * s))
        for i, (f, b, s) in enumerate(zip(fit.features, fit.coefficients, std))
    ]
    df = local_frame(study.spark, data, "position int, feature string, coefficient double, std double, scaled double")
    w = Window.orderBy(F.abs("scaled").desc(), F.col("position"))
    return df.select(F.row_number().over(w).alias("rank"), *df.columns)


@empty_without_rows("rank int, position int, feature string, coefficient double, std double, scaled double")
def standardized_coefficients_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients at lambda 0.1 on a common scale, ranked."""
    return standardized_coefficients(Study.descriptors(spark, data_dir), 0.1, 0.0)


# Reference SQL (DuckDB, tables as views under their names).

KFOLD_ASSIGN_SQL = """
SELECT DISTINCT sample_id, CAST(sample_id % 5 AS INTEGER) AS fold
FROM descriptors WHERE isfinite(COLUMNS(* EXCLUDE (sample_id)))
"""
