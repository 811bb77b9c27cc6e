"""Predicting temperatures the model has not seen: new uploads, and formulas kept out of the fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import all_finite, trim_blank
from tclens.operators.moments import fold_moments
from tclens.operators.regression import fit_linear
from tclens.plans.study import Study
from tclens.plans.uploads import current_rows, upload_lines
from tclens.sources import tables
from tclens.sources.uploads import parse_lines

# A light ridge penalty: nearly least squares, but stable on collinear descriptors.
REG_PARAM = 0.001


def scored_uploads(study: Study, current: DataFrame) -> DataFrame:
    """``current`` (uploaded rows with the study's columns) with the prediction of the model fitted on the study.

    The prediction is null where a predictor is missing or the study has no analysis rows.
    """
    prediction = F.lit(None).cast("double")
    if study.moments.n >= 1:
        model = fit_linear(study.moments, study.target, REG_PARAM, 0.0)
        prediction = F.when(all_finite(study.predictors), model.prediction())
    known = study.table.select(study.key).distinct().withColumn("in_table", F.lit(True))
    scored = current.select(
        study.key, "file_name", "line_no", "sent_at", F.col(study.target).alias("measured_temp"), prediction.alias("prediction")
    )
    return scored.join(known, study.key, "left").select(
        study.key,
        "file_name",
        "line_no",
        "sent_at",
        F.coalesce("in_table", F.lit(False)).alias("in_table"),
        "measured_temp",
        "prediction",
    )


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted beside measured temperature for the current version of every uploaded descriptor sample."""
    study = Study.descriptors(spark, data_dir)
    lines = parse_lines(upload_lines(spark, data_dir))
    return scored_uploads(study, current_rows(lines, "descriptors", study.table, ("file_name", "line_no", "sent_at")))


def errors_by_group(study: Study, groups: DataFrame, group: str) -> DataFrame:
    """Mean measured and predicted target per group, each predicted by a model fitted without that group.

    ``groups`` (the study's key, ``group``) names each sample's group. All
    samples of a group share the fold of their smallest key, so no group is
    both fitted and predicted. Prediction and error are null when no other
    fold has rows.
    """
    members = study.project().join(groups, study.key)
    folds = members.groupBy(group).agg(F.pmod(F.min(study.key), F.lit(study.folds)).cast("int").alias("fold"))
    rows = study.rows.join(members.join(folds, group), study.key)
    moments = fold_moments(rows, study.spec.numeric, F.col("fold"))
    predictions = [F.lit(None).cast("double")]
    if len(moments.folds) > 1:
        for fold in moments.folds:
            model = fit_linear(moments.without(fold), study.target, REG_PARAM, 0.0)
            predictions.insert(0, F.when(F.col("fold") == fold, model.prediction()))
    return (
        rows.select(group, "fold", F.col(study.target).alias("measured"), F.coalesce(*predictions).alias("predicted"))
        .groupBy(group, "fold")
        .agg(F.count("*").alias("n_samples"), F.avg("measured").alias("mean_temp"), F.avg("predicted").alias("prediction"))
        .withColumn("error", F.col("mean_temp") - F.col("prediction"))
    )


def unseen_material_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the descriptor model is off for each chemical formula when it never saw that formula."""
    formulas = tables.read_table(spark, data_dir, "compositions").select(tables.KEY, trim_blank(F.col("material")).alias("material"))
    return errors_by_group(Study.descriptors(spark, data_dir), formulas.where("material <> ''").distinct(), "material")
