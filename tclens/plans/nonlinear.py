"""Nonlinear regression: held-out predictions of a kernel ridge model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import col
from tclens.operators.kernel import FourierFeatures, held_out_fits
from tclens.operators.moments import expanded_moments
from tclens.plans.study import Study
from tclens.session import new_output_dir


def kernel_predictions(study: Study) -> DataFrame:
    """(key, fold, target, prediction) of every analysis row, predicted by the model of the other folds; null if those are empty.

    Two passes learn: one for the predictors' scale, one for the products of
    their features. The third predicts.
    """
    names = [study.key, "fold", study.target, "prediction"]
    features = FourierFeatures.draw(study.column_stats)
    moments = expanded_moments(study.rows, study.predictors, study.target, study.fold(), features, features.names)
    fits = {fold: (fit.coefficients, fit.intercept) for fold, fit in held_out_fits(moments, study.target).items()}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch.column(1).to_numpy()
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[3:]])
            found = np.full(len(folds), np.nan)
            for fold in np.unique(folds):
                if int(fold) in fits:
                    coefficients, intercept = fits[int(fold)]
                    found[folds == fold] = features(x[folds == fold]) @ coefficients + intercept
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, from_pandas=True)], names)

    rows = study.rows.select(F.col(study.key).cast("long"), study.fold().alias("_fold"), col(study.target).cast("double"), *map(col, study.predictors))
    return rows.mapInArrow(predict, f"{study.key} bigint, fold int, {study.target} double, prediction double")


def fold_scores(predicted: DataFrame, target: str) -> DataFrame:
    """(fold, n, r2) of held-out predictions; R² is null where the target does not vary."""
    total = F.var_pop(target) * F.count("*")
    missed = F.sum((F.col(target) - F.col("prediction")) ** 2)
    return predicted.groupBy("fold").agg(F.count("*").alias("n"), F.when(total > 0, 1.0 - missed / total).alias("r2"))


def nonlinear_regression_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical temperature of every descriptor sample as a kernel ridge model of the other folds predicts it.

    The R² of each fold and their mean are written to a new output folder
    (``scores`` and ``mean``).
    """
    study = Study.descriptors(spark, data_dir)
    folder = new_output_dir(spark, "kernel-ridge")
    predictions = kernel_predictions(study)
    predictions.write.parquet(f"{folder}/predictions")
    predicted = spark.read.schema(predictions.schema).parquet(f"{folder}/predictions")
    fold_scores(predicted, study.target).write.parquet(f"{folder}/scores")
    spark.read.parquet(f"{folder}/scores").agg(F.avg("r2").alias("mean_r2")).write.parquet(f"{folder}/mean")
    return predicted
