"""Tuning a caller's own regressors by cross-validation, and comparing them on held-out samples.

Any Spark ML regressor can take part, each with its own grid of settings. The
analysis rows are written once with their fold, one folder per fold, so that
every fit reads just the folds it learns from and a lost executor costs no
recomputation. Fits run side by side, as many as asked for. All settings of a
regressor are scored on a fold in one pass over it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import col, sql_name
from tclens.operators.regression import REG_PARAMS
from tclens.plans.study import Study
from tclens.session import new_output_dir
from tclens.sources.local import local_frame

FEATURES, LABEL = "features", "label"


@dataclass(frozen=True)
class Candidate:
    """A regressor that reads ``features`` and ``label``, and the settings to try; no settings means its own."""

    name: str
    regressor: Estimator
    grid: Sequence[dict] = field(default_factory=lambda: [{}])


@dataclass(frozen=True)
class Tuned:
    """What tuning found; ``grid`` has one row per regressor and setting."""

    grid: DataFrame
    held_out: DataFrame  # every sample with each regressor's prediction from the other folds
    best: str | None  # the regressor with the highest mean R²
    model: Model | None  # its best setting fitted on all rows


def _folds(study: Study) -> tuple[DataFrame, list[int]]:
    """The analysis rows (key, fold, label, features) written by fold, and the folds that have rows."""
    values = ", ".join(f"CAST({sql_name(c)} AS DOUBLE)" for c in study.predictors)
    rows = study.rows.select(
        F.col(study.key), study.fold().alias("fold"), col(study.target).cast("double").alias(LABEL), array_to_vector(F.expr(f"array({values})")).alias(FEATURES)
    )
    folder = new_output_dir(study.spark, f"folds-{study.spec.name}")
    rows.repartition("fold", F.pmod(F.xxhash64(study.key), F.lit(64))).write.partitionBy("fold").parquet(folder)
    stored = study.spark.read.schema(rows.schema).parquet(folder)
    return stored, sorted(r.fold for r in stored.select("fold").distinct().collect())


def _scores(models: Sequence[Model], test: DataFrame) -> list[float | None]:
    """R² of every model on ``test`` in one pass; null where the label does not vary."""
    scored, names = test, []
    for i, model in enumerate(models):
        predicted = model.transform(scored.select(*test.columns, *names))
        names.append(f"prediction_{i}")
        scored = predicted.withColumnRenamed(model.getOrDefault("predictionCol"), names[-1])
    total = F.var_pop(LABEL) * F.count(LABEL)
    row = scored.agg(total.alias("total"), *[F.sum((F.col(LABEL) - F.col(n)) ** 2).alias(n) for n in names]).first()
    return [1.0 - row[n] / row.total if row.total else None for n in names]


def _written(setting: dict) -> str:
    return ", ".join(f"{param.name}={value}" for param, value in setting.items())


def tune(study: Study, candidates: Sequence[Candidate], parallel: int = 4) -> Tuned:
    """Mean held-out R² of every setting of every candidate, its predictions at its best setting, and the best model of all.

    A setting's best is the highest mean, the earliest on ties, and the first
    setting where no mean is defined: some fold's target does not vary, or no
    fold has others to learn from. Held-out predictions are null in that last case.
    """
    rows, folds = _folds(study)
    fits = [(c, fold) for c in candidates for fold in folds] if len(folds) > 1 else []

    def fit(task: tuple[Candidate, int]) -> tuple[list[Model], list[float | None]]:
        candidate, fold = task
        train = rows.where(F.col("fold") != fold)
        models = [candidate.regressor.fit(train, setting) for setting in candidate.grid]
        return models, _scores(models, rows.where(F.col("fold") == fold))

    with ThreadPoolExecutor(parallel) as pool:
        found = dict(zip([(c.name, fold) for c, fold in fits], pool.map(inheritable_thread_target(study.spark)(fit), fits)))

    grid, best = [], {}
    for c in candidates:
        means = []
        for i in range(len(c.grid)):
            scores = [found[c.name, fold][1][i] for fold in folds] if fits else [None]
            means.append(None if None in scores else float(np.mean(scores)))
        best[c.name] = max(range(len(means)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
        grid += [(c.name, i, _written(s), m, i == best[c.name]) for i, (s, m) in enumerate(zip(c.grid, means))]

    held_out = None
    for fold in folds:
        part = rows.where(F.col("fold") == fold)
        names = [study.key, "fold", LABEL]
        for c in candidates:
            if fits:
                model = found[c.name, fold][0][best[c.name]]
                part = model.transform(part).withColumnRenamed(model.getOrDefault("predictionCol"), f"{c.name}_prediction")
            else:
                part = part.withColumn(f"{c.name}_prediction", F.lit(None).cast("double"))
            names.append(f"{c.name}_prediction")
            part = part.select(*names, FEATURES)
        part = part.select(*names)
        held_out = part if held_out is None else held_out.unionByName(part)
    if held_out is None:
        schema = ", ".join([f"{study.key} bigint, fold int, {LABEL} double", *[f"{c.name}_prediction double" for c in candidates]])
        held_out = local_frame(study.spark, [], schema)

    winner = max((g for g in grid if g[3] is not None), key=lambda g: g[3], default=None)
    model = None
    if winner:
        chosen = next(c for c in candidates if c.name == winner[0])
        model = chosen.regressor.fit(rows, chosen.grid[winner[1]])
    scores = local_frame(study.spark, grid, "regressor string, grid_order int, setting string, mean_r2 double, best boolean")
    return Tuned(scores, held_out.withColumnRenamed(LABEL, study.target), winner and winner[0], model)


def _ridge_and_tree() -> list[Candidate]:
    """Ridge over the usual penalties beside regression trees of three depths."""
    ridge = LinearRegression(featuresCol=FEATURES, labelCol=LABEL, elasticNetParam=0.0, solver="normal")
    tree = DecisionTreeRegressor(featuresCol=FEATURES, labelCol=LABEL, seed=1)
    return [
        Candidate("ridge", ridge, ParamGridBuilder().addGrid(ridge.regParam, list(REG_PARAMS)).build()),
        Candidate("tree", tree, ParamGridBuilder().addGrid(tree.maxDepth, [2, 5, 10]).build()),
    ]


def tune_caller_regressors(spark: SparkSession, data_dir: str, candidates: Callable[[], list[Candidate]] = _ridge_and_tree) -> DataFrame:
    """Every descriptor sample with what each tuned regressor predicts for it from the other folds.

    The scores of all settings (``grid``) and the best model, fitted on all rows
    (``model``), are written to a new output folder.
    """
    tuned = tune(Study.descriptors(spark, data_dir), candidates())
    folder = new_output_dir(spark, "tuned-regressors")
    tuned.grid.write.parquet(f"{folder}/grid")
    if tuned.model is not None:
        tuned.model.write().save(f"{folder}/model")
    return tuned.held_out
