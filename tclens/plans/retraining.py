"""Keeping a tuned model up to date with changed rows.

A stored model keeps the per-fold sums it was tuned from. When samples change,
only their old and new rows are read: their sums are taken out and added, and
the model is tuned again from the result. The new model replaces the stored one
only if it predicts held-out samples of the current table at least as well.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import all_finite
from tclens.operators.moments import FoldMoments, fold_moments
from tclens.operators.regression import LinearFit, fit_linear, grid_search, heldout_r2
from tclens.plans.study import Study, empty_without_rows, require_rows
from tclens.plans.uploads import current_rows, merge_current, upload_lines
from tclens.session import new_output_dir
from tclens.sources.local import local_frame
from tclens.sources.uploads import parse_lines

# A column whose variance is a smaller share of its mean square has lost its digits in the subtraction.
_LEAST_VARIANCE = 1e-9


@dataclass(frozen=True)
class StoredModel:
    """A tuned model with the sums it was learned from."""

    fit: LinearFit
    moments: FoldMoments
    target: str


def tuned(moments: FoldMoments, target: str) -> StoredModel:
    """The best setting of the usual grid, fitted on all rows."""
    result = grid_search(moments, target)
    _, reg_param, elastic_net_param, _ = result.settings[result.best]
    return StoredModel(fit_linear(moments.of(), target, reg_param, elastic_net_param), moments, target)


def save_model(spark: SparkSession, model: StoredModel, folder: str) -> None:
    """Write ``model`` to the new ``folder``: its setting and coefficients, and the sums of each fold."""
    m, fit = model.moments, model.fit
    head = [(model.target, list(m.columns), m.shift.tolist(), list(fit.features), fit.coefficients.tolist(), fit.intercept, fit.reg_param, fit.elastic_net_param)]
    local_frame(
        spark,
        head,
        "target string, columns array<string>, shift array<double>, features array<string>, coefficients array<double>, "
        "intercept double, reg_param double, elastic_net_param double",
    ).write.parquet(f"{folder}/model")
    folds = [(f, m.gram[i].ravel().tolist(), m.mins[i].tolist(), m.maxs[i].tolist()) for i, f in enumerate(m.folds)]
    local_frame(spark, folds, "fold int, gram array<double>, mins array<double>, maxs array<double>").write.parquet(f"{folder}/moments")


def load_model(spark: SparkSession, folder: str) -> StoredModel:
    head = spark.read.parquet(f"{folder}/model").first()
    rows = sorted(spark.read.parquet(f"{folder}/moments").collect(), key=lambda r: r.fold)
    q = len(head.columns) + 1
    moments = FoldMoments(
        tuple(head.columns),
        tuple(r.fold for r in rows),
        np.array(head["shift"]),
        np.array([r.gram for r in rows]).reshape(-1, q, q),
        np.array([r.mins for r in rows]).reshape(-1, q - 1),
        np.array([r.maxs for r in rows]).reshape(-1, q - 1),
    )
    fit = LinearFit(tuple(head.features), np.array(head.coefficients), head.intercept, head.reg_param, head.elastic_net_param)
    return StoredModel(fit, moments, head.target)


def updated_moments(moments: FoldMoments, added: DataFrame, removed: DataFrame, fold: F.Column) -> FoldMoments | None:
    """``moments`` with the rows of ``removed`` taken out and those of ``added`` put in; null if they have to be computed anew.

    That is the case where nearly all variance of a column went with the removed
    rows, so that the difference holds no exact digits.
    """
    new, old = (fold_moments(rows, moments.columns, fold, shift=moments.shift) for rows in (added, removed))
    folds = tuple(sorted({*moments.folds, *new.folds}))
    q = len(moments.columns) + 1
    gram = np.zeros((len(folds), q, q))
    mins, maxs = np.full((len(folds), q - 1), np.inf), np.full((len(folds), q - 1), -np.inf)
    for part, sign in ((moments, 1), (new, 1), (old, -1)):
        for i, f in enumerate(part.folds):
            at = folds.index(f)
            gram[at] += sign * part.gram[i]
            if sign > 0:
                mins[at], maxs[at] = np.minimum(mins[at], part.mins[i]), np.maximum(maxs[at], part.maxs[i])
    kept = gram[:, 0, 0] > 0.5
    result = replace(moments, folds=tuple(f for f, k in zip(folds, kept) if k), gram=gram[kept], mins=mins[kept], maxs=maxs[kept])
    for f in (None, *result.folds):
        part = result.of(None if f is None else [g for g in result.folds if g != f])
        if part.n and np.any(~part.constant & (np.diag(part.comoment) <= _LEAST_VARIANCE * (np.diag(part.comoment) + part.n * part.mean**2))):
            return None
    return result


def held_out_score(model: StoredModel, current: FoldMoments) -> float | None:
    """Mean R² on the folds of ``current``, each predicted by the model's setting fitted on its own rows of the other folds."""
    scores = []
    for f in current.folds:
        train = model.moments.without(f)
        fit = fit_linear(train, model.target, model.fit.reg_param, model.fit.elastic_net_param) if train.n else None
        scores.append(heldout_r2(current, f, fit, model.target) if fit else None)
    return float(np.mean(scores)) if scores and None not in scores else None


@dataclass(frozen=True)
class Retrained:
    model: StoredModel  # the one to use from now on
    replaced: bool
    stored_score: float | None
    new_score: float | None


def better_of(stored: StoredModel, new: StoredModel) -> Retrained:
    """``new`` if it scores at least as well as ``stored`` on held-out rows of its table; also where no score is defined for ``stored`` alone."""
    stored_score, new_score = (held_out_score(m, new.moments) for m in (stored, new))
    replaced = new_score is not None and (stored_score is None or new_score >= stored_score)
    return Retrained(new if replaced else stored, replaced, stored_score, new_score)


def retrain(stored: StoredModel, study: Study, changed: DataFrame) -> Retrained:
    """Tune again with the rows of ``changed``, each of which replaces all rows of its sample in the study's table."""
    removed = study.rows.join(changed.select(study.key), study.key, "left_semi")
    added = changed.where(all_finite(study.spec.numeric))
    moments = updated_moments(stored.moments, added, removed, study.fold())
    if moments is None:
        merged = merge_current(study.table, changed, study.key)
        moments = Study(study.spark, merged, study.spec, study.folds).fold_moments
    if not moments.folds:
        return Retrained(stored, False, None, None)
    return better_of(stored, tuned(moments, stored.target))


@empty_without_rows(
    "position int, feature string, coefficient double, intercept double, reg_param double, elastic_net_param double, "
    "replaced boolean, stored_r2 double, new_r2 double"
)
def retrain_with_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The descriptor model to use once the current uploads are merged in: its coefficients, whether it is new, and both models' held-out R².

    The model of the table alone and the one kept are written to a new output
    folder (``before`` and ``after``), to go on from with the next uploads.
    """
    study = Study.descriptors(spark, data_dir)
    require_rows(study, 1)
    folder = new_output_dir(spark, "retrained")
    save_model(spark, tuned(study.fold_moments, study.target), f"{folder}/before")
    changed = current_rows(parse_lines(upload_lines(spark, data_dir)), "descriptors", study.table)
    changed.write.parquet(f"{folder}/changed")
    result = retrain(load_model(spark, f"{folder}/before"), study, spark.read.schema(changed.schema).parquet(f"{folder}/changed"))
    save_model(spark, result.model, f"{folder}/after")
    fit = result.model.fit
    rows = [
        (i, f, float(b), fit.intercept, fit.reg_param, fit.elastic_net_param, result.replaced, result.stored_score, result.new_score)
        for i, (f, b) in enumerate(zip(fit.features, fit.coefficients))
    ]
    return local_frame(
        spark,
        rows,
        "position int, feature string, coefficient double, intercept double, reg_param double, elastic_net_param double, "
        "replaced boolean, stored_r2 double, new_r2 double",
    )
