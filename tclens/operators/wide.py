"""Principal components of tables with tens of thousands of mostly-zero columns.

The correlation matrix of such a table does not fit the driver, but its product
with a few vectors does: every task multiplies its own non-zero entries, and
the results, one number per column and vector, are added up. The components
come from a growing basis of such products (block Krylov). The passes end when
the remaining error of every component is proven small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tclens.operators.moments import TREE_BUCKETS
from tclens.operators.pca import orient

# Vectors multiplied in one pass beyond the components asked for, and the most passes.
_EXTRA = 10
_MOST_PASSES = 40


@dataclass(frozen=True)
class WidePca:
    """``components`` are unit loadings of the standardized columns (columns x k); constant columns have none."""

    mean: np.ndarray
    std: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    ratio: np.ndarray


# The sum over a batch of rows, from each entry's row, column and value and the number of rows.
_Sums = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def _sum_of(entries: DataFrame, sums: _Sums) -> np.ndarray | None:
    """The total of ``sums`` over all rows, added up within tasks and then in a tree; null without rows."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                columns, values = batch.columns
                row = np.repeat(np.arange(batch.num_rows), columns.value_lengths().to_numpy())
                part = sums(row, columns.flatten().to_numpy(), values.flatten().to_numpy(), batch.num_rows)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["part"])

    parts = entries.mapInArrow(added, "part array<double>").select(array_to_vector("part").alias("part"))
    for bucket in (F.spark_partition_id() % TREE_BUCKETS, F.lit(0)):
        parts = parts.groupBy(bucket.alias("bucket")).agg(Summarizer.sum(F.col("part")).alias("part")).select("part")
    row = parts.first()
    return None if row is None else row.part.toArray()


def wide_pca(rows: DataFrame, width: int, k: int, tolerance: float = 1e-8, seed: int = 3) -> WidePca:
    """The first ``k`` components of standardized columns, as the exact fit gives them.

    ``rows`` should be a written table with ``positions`` (array<int>, from 0 to
    ``width`` - 1, each once) and ``values`` (array<double>, finite) of the
    non-zero entries of each row; it is read once per pass. The driver holds
    some hundred numbers per column at most.
    """
    entries = rows.select(F.col("positions").cast("array<int>"), F.col("values").cast("array<double>"))

    def moments(row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        return np.concatenate([np.bincount(column, w, width) for w in (value, value**2)] + [[n]])

    found = _sum_of(entries, moments)
    n = round(found[-1]) if found is not None else 0  # the sum is a weighted mean and may miss a whole number by a little
    if n < 2:
        raise ValueError(f"{n} rows; components need two")
    mean = found[:width] / n
    square = found[width : 2 * width] / n
    spread = square - mean**2
    varies = spread > 1e-12 * square
    std = np.where(varies, np.sqrt(np.maximum(spread, 0.0) * n / (n - 1)), 0.0)
    scale = np.where(varies, 1.0 / np.where(varies, std, 1.0), 0.0)
    if not 0 < k <= varies.sum():
        raise ValueError(f"{k} components of {int(varies.sum())} columns that vary")

    def product(vectors: np.ndarray) -> np.ndarray:
        """The correlation matrix times ``vectors`` (columns x m)."""
        scaled = scale[:, None] * vectors

        def multiplied(row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
            out = []
            for v in scaled.T:
                scores = np.bincount(row, value * v[column], n)
                out.append(np.bincount(column, value * scores[row], width))
            return np.concatenate(out)

        total = _sum_of(entries, multiplied).reshape(vectors.shape[::-1]).T
        return scale[:, None] * (total - n * np.outer(mean, mean @ scaled)) / (n - 1)

    basis = image = np.zeros((width, 0))
    block = np.random.default_rng(seed).normal(size=(width, min(k + _EXTRA, int(varies.sum())))) * varies[:, None]
    for _ in range(_MOST_PASSES):
        for _ in range(2):  # once more, for the digits lost the first time
            block = block - basis @ (basis.T @ block)
            left, sizes, _ = np.linalg.svd(block, full_matrices=False)
            block = left[:, sizes > 1e-10 * max(1.0, sizes[0])]
        if block.shape[1]:
            turned = product(block)
            basis, image = np.hstack([basis, block]), np.hstack([image, turned])
        inner = basis.T @ image
        values, within = np.linalg.eigh((inner + inner.T) / 2)
        values, within = values[::-1][:k], within[:, ::-1][:, :k]
        vectors = basis @ within
        error = np.linalg.norm(image @ within - vectors * values, axis=0)
        if len(values) == k and np.all(error <= tolerance * values[0]) or not block.shape[1]:
            return WidePca(mean, std, orient(vectors), values, values / varies.sum())
        block = turned
    raise ArithmeticError(f"components are still off by {error.max():g} after {_MOST_PASSES} passes")
