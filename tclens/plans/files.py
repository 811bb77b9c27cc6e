"""The whole study of CSV files that have no row key: tuned regression, principal components and scores per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import col, sql_name
from tclens.operators.pca import loadings_frame, rank_loadings, score_columns, variance_frame
from tclens.plans.components import K, pca_of
from tclens.plans.models import REPORT_SCHEMA, regression_report
from tclens.plans.study import NoAnalysisRows, Study
from tclens.session import new_output_dir
from tclens.sources.csv import numbered_lines
from tclens.sources.local import local_frame
from tclens.sources.tables import TARGET, TableSpec, preview

LINE = "line"
_NUMBERS = {"double", "float", "int", "bigint", "smallint", "tinyint"}


def study_of_file(spark: SparkSession, path: str, name: str, target: str = TARGET, ignored: tuple[str, ...] = ("material",)) -> Study:
    """A CSV table as a study whose rows are keyed by line: equal lines stay separate measurements.

    Every column but the target and the ignored ones is a predictor. One whose
    type is not numeric, because a value is junk or all are missing, is read as
    numbers where it holds some; the other rows are left out as invalid.
    """
    table = numbered_lines(spark, path, LINE)
    types = dict(table.dtypes)
    predictors = tuple(c for c in table.columns if c not in (LINE, target, *ignored))
    text = [c for c in (*predictors, target) if types[c] not in _NUMBERS]
    table = table.withColumns({c: F.expr(f"try_cast({sql_name(c)} AS DOUBLE)") for c in text})
    return Study(spark, table, TableSpec(name, LINE, target, predictors, ignored), unique=True)


def file_report(study: Study, out_dir: str) -> DataFrame:
    """The ranked coefficients of the tuned model; everything else the study finds is written under ``out_dir``.

    Written are ``grid`` (the mean R² of every setting), and with two rows or
    more ``explained_variance``, ``loadings`` (ranked) and ``scores`` (by line,
    with the target). The first rows of the file are printed.
    """
    preview(study.table, study.key).show()
    report = regression_report(study)
    report.grid.write.parquet(f"{out_dir}/grid")
    if study.moments.n >= 2:
        fit = pca_of(study, min(K, len(study.predictors)))
        variance_frame(study.spark, fit).write.parquet(f"{out_dir}/explained_variance")
        rank_loadings(loadings_frame(study.spark, fit)).write.parquet(f"{out_dir}/loadings")
        study.project(col(study.target), *score_columns(fit)).write.parquet(f"{out_dir}/scores")
    return report.coefficients


def study_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The report of every file of ``paths`` (name to path), with the name as ``source``; a file without valid rows has none."""
    found = local_frame(spark, [], f"source string, {REPORT_SCHEMA}")
    for name, path in paths.items():
        try:
            report = file_report(study_of_file(spark, path, name), new_output_dir(spark, f"study-{name}"))
        except NoAnalysisRows:
            continue
        found = found.unionByName(report.select(F.lit(name).alias("source"), "*"))
    return found.select("source", "rank", "position", "feature", "coefficient", "intercept", "reg_param", "elastic_net_param", "mean_r2")
