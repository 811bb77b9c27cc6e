"""Caller-supplied Spark ML stages in place of the built-in ones.

A caller may pass their own assembler, scaler, decomposition or regressor;
any of them replaces the default stage. A supplied assembler decides the
input columns itself. The pipeline is fitted on the analysis rows and its
output vector is returned in long form, one row per sample and position.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.base import Estimator, Transformer
from pyspark.ml.feature import PCA, MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.plans.study import Study
from tclens.session import new_output_dir
from tclens.sources.local import local_frame


def _output_col(stage: Estimator | Transformer) -> str | None:
    if stage.hasParam("outputCol"):
        return stage.getOrDefault("outputCol")
    if stage.hasParam("predictionCol"):
        return stage.getOrDefault("predictionCol")
    return None


def custom_pipeline(
    study: Study,
    assembler: Estimator | Transformer | None = None,
    scaler: Estimator | Transformer | None = None,
    model: Estimator | Transformer | None = None,
) -> tuple[DataFrame, str]:
    """Fit assembler -> scaler -> model on the analysis rows; returns the scored rows and the output column.

    Defaults: every predictor assembled into ``features`` and standardized
    with centring into ``scaledFeatures``; no model. Caller stages must read
    the column the previous stage writes.
    """
    stages: list[Estimator | Transformer] = [
        assembler or VectorAssembler(inputCols=list(study.predictors), outputCol="features"),
        scaler or StandardScaler(inputCol="features", outputCol="scaledFeatures", withMean=True, withStd=True),
    ]
    if model is not None:
        stages.append(model)
    # Every stage reads the rows to be fitted, some many times; they are prepared once.
    folder = new_output_dir(study.spark, f"stages-{study.spec.name}")
    study.rows.write.parquet(folder)
    rows = study.spark.read.schema(study.rows.schema).parquet(folder)
    return Pipeline(stages=stages).fit(rows).transform(rows), _output_col(stages[-1])


def vector_long_form(scored: DataFrame, key: str, output: str) -> DataFrame:
    """(key, position, value) for every entry of a vector or scalar output column."""
    dtype = dict(scored.dtypes)[output]
    if dtype in ("double", "float", "int", "bigint"):
        return scored.select(key, F.lit(0).alias("position"), F.col(output).cast("double").alias("value"))
    return scored.select(key, F.posexplode(vector_to_array(output)).alias("position", "value")).select(
        key, F.col("position").cast("int"), "value"
    )


def with_custom_stages(study: Study, **stages) -> DataFrame:
    """(source, key, position, value): the last stage's output on the analysis rows of one table; none below two rows."""
    if study.rows.limit(2).count() < 2:
        return local_frame(study.spark, [], f"source string, {study.key} bigint, position int, value double")
    scored, out = custom_pipeline(study, **stages)
    return vector_long_form(scored, study.key, out).select(F.lit(study.spec.name).alias("source"), "*")


def custom_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's choice of stages on both tables.

    Descriptors: predictors scaled onto [0, 1], then a ``LinearRegression``
    (lambda 0.1, alpha 0); one prediction per sample. Compositions: the light
    elements up to neon alone, standardized, then two ``PCA`` components.
    """
    descriptors, compositions = Study.descriptors(spark, data_dir), Study.compositions(spark, data_dir)
    predictions = with_custom_stages(
        descriptors,
        scaler=MinMaxScaler(inputCol="features", outputCol="scaledFeatures"),
        model=LinearRegression(
            featuresCol="scaledFeatures", labelCol=descriptors.target, regParam=0.1, elasticNetParam=0.0, solver="normal"
        ),
    )
    components = with_custom_stages(
        compositions,
        assembler=VectorAssembler(inputCols=list(compositions.predictors[:10]), outputCol="features"),
        model=PCA(k=2, inputCol="scaledFeatures", outputCol="components"),
    )
    return predictions.unionByName(components)
