"""One table under study: its columns, analysis rows and shared statistics."""

from __future__ import annotations

import functools
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import all_finite
from tclens.operators.moments import ColumnStats, FoldMoments, Moments, column_stats, fold_moments
from tclens.sources import tables
from tclens.sources.local import local_frame
from tclens.sources.tables import TableSpec

FOLDS = 5


class Study:
    """A wide table with a numeric target, as the analyses see it.

    Analysis rows are the unique samples whose predictors and target are all
    finite. The fold of a sample is ``sample_id mod 5``, a function of the
    key alone, so it does not depend on row order or partitioning.
    """

    def __init__(
        self, spark: SparkSession, table: DataFrame, spec: TableSpec, folds: int = FOLDS, strict: bool = False, unique: bool = False
    ):
        """``strict`` fails on any row with a null, NaN or infinite value instead of leaving it out.

        ``unique`` says that no key occurs twice, so no copies have to be removed.
        """
        self.spark = spark
        self.table = table
        self.spec = spec
        self.folds = folds
        self.unique = unique
        if strict:
            tables.require_valid(table, spec)

    @classmethod
    def descriptors(cls, spark: SparkSession, data_dir: str) -> Study:
        return cls(spark, *tables.descriptors(spark, data_dir))

    @classmethod
    def compositions(cls, spark: SparkSession, data_dir: str) -> Study:
        return cls(spark, *tables.compositions(spark, data_dir))

    @property
    def key(self) -> str:
        return self.spec.key

    @property
    def target(self) -> str:
        return self.spec.target

    @property
    def predictors(self) -> tuple[str, ...]:
        return self.spec.predictors

    def position(self, feature: str) -> int:
        return self.spec.predictors.index(feature)

    def fold(self) -> Column:
        return F.pmod(F.col(self.key), F.lit(self.folds)).cast("int")

    @cached_property
    def rows(self) -> DataFrame:
        return tables.analysis_rows(self.table, self.spec, unique=self.unique)

    def project(self, *columns: Column | str) -> DataFrame:
        """The analysis rows reduced to the key and ``columns``, projected before de-duplication.

        Copies are exact, so projecting first yields the same rows while the
        de-duplication shuffle carries a few columns instead of the whole row.
        """
        valid = self.table.filter(all_finite(self.spec.numeric))
        projected = valid.select(F.col(self.key), *columns)
        return projected if self.unique else projected.distinct()

    @cached_property
    def fold_moments(self) -> FoldMoments:
        """Per-fold moments of predictors and target: one distributed pass."""
        return fold_moments(self.rows, self.spec.numeric, self.fold())

    @cached_property
    def column_stats(self) -> ColumnStats:
        """Per-predictor count, mean, deviation and range: O(p) per row, for jobs that need no cross products."""
        return column_stats(self.rows, self.spec.predictors)

    @cached_property
    def moments(self) -> Moments:
        return self.fold_moments.of()

    @cached_property
    def predictor_moments(self) -> Moments:
        return self.moments.select(self.spec.predictors)


class NoAnalysisRows(ValueError):
    """Raised when a model needs more analysis rows than the table has."""


def require_rows(study: Study, minimum: int) -> None:
    if study.moments.n < minimum:
        raise NoAnalysisRows(f"{study.spec.name}: {int(study.moments.n)} analysis rows, {minimum} needed")


def empty_without_rows(schema: str, row: tuple | None = None):
    """Decorate a query of (spark, data_dir): without analysis rows the result is empty
    (or the single ``row``, for one-row summaries) with ``schema``."""

    def wrap(fn):
        @functools.wraps(fn)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return fn(spark, data_dir)
            except NoAnalysisRows:
                return local_frame(spark, [] if row is None else [row], schema)

        return run

    return wrap
