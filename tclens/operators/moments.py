"""Sufficient statistics of a wide numeric table, per fold, in one scan.

Every linear method here (correlation, PCA, ridge, lasso, elastic net and
their cross-validation) depends on the rows only through counts, sums and
sums of products. This module computes those once: each partition
multiplies its rows into an augmented Gram matrix per fold with NumPy
(``mapInArrow``) and notes the minima and maxima. With few partitions the
driver adds those partial matrices itself; with many, Spark adds them
through a tree of partition buckets, so the driver receives one
(p + 1)(p + 2) / 2 vector per fold.

Raw sums of squares lose precision when a mean is large against its spread;
the pass is then repeated on values shifted by the means. The training set
of a fold is the total minus that fold, so one pass serves every
cross-validation fit. Jobs that need only per-column moments use
``column_stats``, a JVM-side vector summary without cross products.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tclens.functions.columns import sql_name

# Buckets of input partitions whose partial matrices are added at the first tree level.
TREE_BUCKETS = 256


@dataclass(frozen=True)
class Moments:
    """Count, mean and centred co-moments of one set of rows."""

    columns: tuple[str, ...]
    n: float
    mean: np.ndarray
    comoment: np.ndarray  # sum over rows of (x - mean)(x - mean)'
    constant: np.ndarray  # True where min == max over the rows

    def cov(self, ddof: int = 1) -> np.ndarray:
        return self.comoment / (self.n - ddof)

    def std(self, ddof: int = 1) -> np.ndarray:
        if self.n - ddof <= 0:
            return np.full(len(self.columns), np.nan)
        sd = np.sqrt(np.clip(np.diag(self.comoment), 0.0, None) / (self.n - ddof))
        return np.where(self.constant, 0.0, sd)

    def corr(self) -> np.ndarray:
        """Pearson correlation; NaN wherever either column is constant (diagonal too)."""
        d = np.sqrt(np.clip(np.diag(self.comoment), 0.0, None))
        ok = ~self.constant & (d > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            c = self.comoment / np.outer(d, d)
        c = np.clip(c, -1.0, 1.0)
        c[~ok, :] = np.nan
        c[:, ~ok] = np.nan
        idx = np.where(ok)[0]
        c[idx, idx] = 1.0
        return c

    def select(self, names: list[str] | tuple[str, ...]) -> Moments:
        idx = [self.columns.index(n) for n in names]
        return Moments(
            columns=tuple(names),
            n=self.n,
            mean=self.mean[idx],
            comoment=self.comoment[np.ix_(idx, idx)],
            constant=self.constant[idx],
        )


@dataclass(frozen=True)
class FoldMoments:
    """Augmented shifted Gram matrices per fold; any union of folds is a sum."""

    columns: tuple[str, ...]
    folds: tuple[int, ...]
    shift: np.ndarray
    gram: np.ndarray  # (folds, q, q) over [1, x - shift]
    mins: np.ndarray  # (folds, p)
    maxs: np.ndarray  # (folds, p)

    def of(self, folds: list[int] | tuple[int, ...] | None = None) -> Moments:
        """Moments of the rows in the given folds (all folds when None)."""
        sel = (
            np.arange(len(self.folds))
            if folds is None
            else np.array([self.folds.index(f) for f in folds if f in self.folds], dtype=int)
        )
        g = self.gram[sel].sum(axis=0)
        n = g[0, 0]
        s = g[0, 1:]
        if n <= 0:
            p = len(self.columns)
            return Moments(self.columns, 0.0, np.full(p, np.nan), np.zeros((p, p)), np.ones(p, bool))
        mean = self.shift + s / n
        comoment = g[1:, 1:] - np.outer(s, s) / n
        comoment = (comoment + comoment.T) / 2.0
        constant = self.mins[sel].min(axis=0) == self.maxs[sel].max(axis=0)
        comoment[constant, :] = 0.0
        comoment[:, constant] = 0.0
        return Moments(self.columns, float(n), mean, comoment, constant)

    def without(self, fold: int) -> Moments:
        return self.of([f for f in self.folds if f != fold])

    def gram_of(self, fold: int) -> np.ndarray:
        return self.gram[self.folds.index(fold)]


# Turns rows of predictors (NumPy, one row each) into rows of derived ones.
Expansion = Callable[[np.ndarray], np.ndarray]


def _gram_batches(n_cols: int, shift: np.ndarray, expand: Expansion | None = None, expanded: int = 0):
    """Partial Gram matrices of [1, x - shift], or of [1, expand(x), y] when the last column is a target y."""
    q = n_cols + 1
    upper = np.triu_indices(expanded + 2 if expand else q)
    out_schema = pa.schema(
        [
            ("fold", pa.int32()),
            ("gram", pa.list_(pa.float64())),
            ("lo", pa.list_(pa.float64())),
            ("hi", pa.list_(pa.float64())),
        ]
    )

    def run(batches):
        acc: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            folds = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.empty((batch.num_rows, q))
            x[:, 0] = 1.0
            for i in range(n_cols):
                values = batch.column(i + 1).to_numpy(zero_copy_only=False)
                x[:, i + 1] = values.astype(np.float64) - shift[i]
            if expand:
                x = np.column_stack([x[:, 0], expand(x[:, 1:-1]), x[:, -1]])
            for f in np.unique(folds):
                xf = x[folds == f]
                g, lo, hi = xf.T @ xf, xf[:, 1:].min(axis=0), xf[:, 1:].max(axis=0)
                key = int(f)
                if key in acc:
                    a = acc[key]
                    acc[key] = [a[0] + g, np.minimum(a[1], lo), np.maximum(a[2], hi)]
                else:
                    acc[key] = [g, lo, hi]
        if acc:
            keys = sorted(acc)
            as_list = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int32()),
                    pa.array([acc[k][0][upper] for k in keys], as_list),
                    pa.array([acc[k][1] for k in keys], as_list),
                    pa.array([acc[k][2] for k in keys], as_list),
                ],
                schema=out_schema,
            )

    return run


# A second, shifted pass runs when a column's raw sum of squares exceeds its
# centred co-moment by this factor (about four of sixteen digits lost).
RECENTRE_RATIO = 1e4


def _one_pass(data: DataFrame, p: int, shift: np.ndarray, expand: Expansion | None = None, expanded: int = 0):
    batches = _gram_batches(p, shift, expand, expanded)
    if expand:
        p, shift = expanded + 1, np.zeros(expanded + 1)
    q = p + 1
    upper = np.triu_indices(q)
    raw = data.mapInArrow(batches, "fold int, gram array<double>, lo array<double>, hi array<double>")
    partial = (
        raw.withColumn("g", array_to_vector("gram"))
        .withColumn("lo", array_to_vector("lo"))
        .withColumn("hi", array_to_vector("hi"))
    )
    merge = [
        Summarizer.sum(F.col("g")).alias("g"),
        Summarizer.min(F.col("lo")).alias("lo"),
        Summarizer.max(F.col("hi")).alias("hi"),
    ]
    # The matrices are added up a tree, so that no single task merges one per
    # input partition and the driver receives one per fold.
    partial = partial.groupBy("fold", (F.spark_partition_id() % TREE_BUCKETS).alias("bucket")).agg(*merge)
    summed = partial.groupBy("fold").agg(*merge).collect()
    summed.sort(key=lambda r: r["fold"])
    folds = tuple(int(r["fold"]) for r in summed)
    if not folds:
        return folds, np.zeros((0, q, q)), np.zeros((0, p)), np.zeros((0, p))
    gram = np.zeros((len(folds), q, q))
    for i, r in enumerate(summed):
        m = np.zeros((q, q))
        m[upper] = r["g"].toArray()
        gram[i] = m + np.triu(m, 1).T
        gram[i, 0, 0] = round(gram[i, 0, 0])  # the number of rows; Spark adds through a weighted mean, which may miss it by a little
    mins = np.array([r["lo"].toArray() for r in summed]) + shift
    maxs = np.array([r["hi"].toArray() for r in summed]) + shift
    return folds, gram, mins, maxs


def _numbered(rows: DataFrame, columns: tuple[str, ...], fold: F.Column | None) -> DataFrame:
    fold_expr = (fold if fold is not None else F.lit(0)).cast("int")
    return rows.withColumn("_fold", fold_expr).selectExpr("_fold", *[f"CAST({sql_name(c)} AS DOUBLE) AS _c{i}" for i, c in enumerate(columns)])


def expanded_moments(
    rows: DataFrame, predictors: tuple[str, ...], target: str, fold: F.Column, expand: Expansion, names: tuple[str, ...]
) -> FoldMoments:
    """Per-fold statistics of the predictors that ``expand`` derives from each row, called ``names``, and of the target.

    The derived columns exist only while their products are added up. They
    should have about the same size, as the pass is not repeated for precision.
    """
    columns = (*predictors, target)
    parts = _one_pass(_numbered(rows, columns, fold), len(columns), np.zeros(len(columns)), expand, len(names))
    folds, gram, mins, maxs = parts
    return FoldMoments((*names, target), folds, np.zeros(len(names) + 1), gram, mins, maxs)


def fold_moments(
    rows: DataFrame,
    columns: list[str] | tuple[str, ...],
    fold: F.Column | None = None,
    shift: np.ndarray | None = None,
) -> FoldMoments:
    """Per-fold sufficient statistics of ``columns``; ``fold`` is an int expression (one fold when None).

    ``rows`` must hold finite values only; the caller filters first. Values
    are shifted by ``shift`` (zeros when None) before multiplying. When a
    column's mean is so large against its spread that the unshifted sums
    would lose precision, the pass is repeated shifted by the means.
    """
    columns = tuple(columns)
    p = len(columns)
    data = _numbered(rows, columns, fold)
    base = np.zeros(p) if shift is None else np.asarray(shift, dtype=float)
    folds, gram, mins, maxs = _one_pass(data, p, base)
    result = FoldMoments(columns, folds, base, gram, mins, maxs)
    if shift is None and folds:
        total = result.of()
        raw = np.diag(gram.sum(axis=0))[1:]
        centred = np.diag(total.comoment)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(total.constant | (centred <= 0), 1.0, raw / centred)
        if np.nanmax(ratio) > RECENTRE_RATIO:
            folds, gram, mins, maxs = _one_pass(data, p, total.mean)
            result = FoldMoments(columns, folds, total.mean, gram, mins, maxs)
    return result


def moments(rows: DataFrame, columns: list[str] | tuple[str, ...], shift: np.ndarray | None = None) -> Moments:
    """Moments of all rows."""
    return fold_moments(rows, columns, shift=shift).of()


def fold_moments_of_array(x: np.ndarray, columns: list[str] | tuple[str, ...], folds: np.ndarray | None = None) -> FoldMoments:
    """The same statistics for rows already in memory (small inputs and checks)."""
    x = np.asarray(x, dtype=float)
    folds = np.zeros(len(x), dtype=int) if folds is None else np.asarray(folds, dtype=int)
    keys = tuple(int(f) for f in np.unique(folds))
    q = x.shape[1] + 1
    gram = np.zeros((len(keys), q, q))
    mins = np.zeros((len(keys), q - 1))
    maxs = np.zeros((len(keys), q - 1))
    for i, f in enumerate(keys):
        xf = np.column_stack([np.ones(int((folds == f).sum())), x[folds == f]])
        gram[i] = xf.T @ xf
        mins[i] = xf[:, 1:].min(axis=0)
        maxs[i] = xf[:, 1:].max(axis=0)
    return FoldMoments(tuple(columns), keys, np.zeros(q - 1), gram, mins, maxs)


def column_ranges(rows: DataFrame, columns: list[str] | tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Minimum and maximum of each column in one aggregate; NaN for both when there are no rows."""
    aggs = [f"min({sql_name(c)}) AS lo{i}" for i, c in enumerate(columns)]
    aggs += [f"max({sql_name(c)}) AS hi{i}" for i, c in enumerate(columns)]
    row = rows.selectExpr(*aggs).first()
    lo = np.array([np.nan if row[f"lo{i}"] is None else row[f"lo{i}"] for i in range(len(columns))], dtype=float)
    hi = np.array([np.nan if row[f"hi{i}"] is None else row[f"hi{i}"] for i in range(len(columns))], dtype=float)
    return lo, hi


def value_or_none(x: float) -> float | None:
    """A plain float for a result row; NaN (undefined) becomes null."""
    x = float(x)
    return None if np.isnan(x) else x


@dataclass(frozen=True)
class ColumnStats:
    """Count, mean, sample standard deviation and range of each column."""

    columns: tuple[str, ...]
    n: float
    mean: np.ndarray
    std: np.ndarray  # 0 for a constant column, NaN with fewer than two rows
    mins: np.ndarray
    maxs: np.ndarray


def column_stats(rows: DataFrame, columns: list[str] | tuple[str, ...]) -> ColumnStats:
    """Per-column moments in one JVM-side vector aggregate: O(p) work per row, no cross products."""
    columns = tuple(columns)
    p = len(columns)
    vec = array_to_vector(F.expr("array(" + ", ".join(f"CAST({sql_name(c)} AS DOUBLE)" for c in columns) + ")"))
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(vec)
    # Grouping on a constant yields no group at all for empty input, where the
    # vector summary could not be evaluated.
    row = rows.groupBy(F.lit(0).alias("_all")).agg(F.count(F.lit(1)).alias("n"), summary.alias("s")).first()
    if row is None:
        nan = np.full(p, np.nan)
        return ColumnStats(columns, 0.0, nan, nan, nan, nan)
    n = float(row["n"])
    s = row["s"]
    mins, maxs = s["min"].toArray(), s["max"].toArray()
    std = np.sqrt(np.clip(s["variance"].toArray(), 0.0, None)) if n >= 2 else np.full(p, np.nan)
    std = np.where(mins == maxs, 0.0, std) if n >= 2 else std
    return ColumnStats(columns, n, s["mean"].toArray(), std, mins, maxs)
