"""The study's tables and how each becomes a set of analysis rows.

A table spec names the key, the target and the predictor columns. The
predictors are read from the stored schema in table order, so a table with
more or fewer properties or elements works unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import all_finite, col, is_finite, sql_name

KEY = "sample_id"
TARGET = "critical_temp"


@dataclass(frozen=True)
class TableSpec:
    """Which columns of a wide table play which role."""

    name: str
    key: str
    target: str
    predictors: tuple[str, ...]
    ignored: tuple[str, ...] = ()

    @property
    def numeric(self) -> tuple[str, ...]:
        return self.predictors + (self.target,)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spec_from_schema(
    df: DataFrame, name: str, key: str = KEY, target: str = TARGET, ignored: tuple[str, ...] = ()
) -> TableSpec:
    """Predictors are every numeric column except the key, the target and ignored ones, in order."""
    numeric_types = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    predictors = tuple(
        f.name
        for f in df.schema.fields
        if f.name not in {key, target, *ignored} and f.dataType.simpleString() in numeric_types
    )
    return TableSpec(name=name, key=key, target=target, predictors=predictors, ignored=ignored)


def descriptors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TableSpec]:
    """The descriptor table: element count and 80 property statistics per sample."""
    df = read_table(spark, data_dir, "descriptors")
    return df, spec_from_schema(df, "descriptors")


def compositions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TableSpec]:
    """The composition table: one amount column per element; the formula text is ignored."""
    df = read_table(spark, data_dir, "compositions")
    return df, spec_from_schema(df, "compositions", ignored=("material",))


def drop_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """``df`` without the named columns; naming a column the table lacks is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*names)


def select_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """The named columns in the given order; naming a column the table lacks is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.select(*[col(n) for n in names])


def preview(df: DataFrame, key: str = KEY, n: int = 20) -> DataFrame:
    """The first ``n`` rows by key: a top-k that reads each partition's best rows only."""
    return df.orderBy(col(key)).limit(n)


def unique_samples(df: DataFrame, key: str = KEY, keyed: bool = False) -> DataFrame:
    """Exact repeated rows kept once.

    Rows that share a key are exact copies in these tables. By default a
    full-row distinct removes them: one shuffle with map-side partial
    de-duplication, planned as a plain grouping on the columns, much cheaper
    for wide rows than keeping the first of every non-key column per key.
    ``keyed`` de-duplicates on the key instead, which leaves the rows
    hash-partitioned by the key, so a later join or grouping on it adds no
    exchange; use it for narrow rows.
    """
    return df.dropDuplicates([key]) if keyed else df.distinct()


def analysis_rows(df: DataFrame, spec: TableSpec, extra: tuple[str, ...] = (), unique: bool = False) -> DataFrame:
    """Unique samples whose predictors and target are all finite, pruned to what models read.

    Where keys are known to be ``unique`` already, nothing is shuffled.
    """
    cols = [spec.key, *spec.numeric, *extra]
    # Copies are exact, so filtering before the distinct gives the same rows
    # and keeps invalid rows out of the shuffle.
    rows = df.selectExpr(*[sql_name(c) for c in cols]).filter(all_finite(spec.numeric))
    return rows if unique else unique_samples(rows, spec.key)


def require_valid(df: DataFrame, spec: TableSpec) -> None:
    """Fail when any row holds a null, NaN or infinite predictor or target (strict assembly).

    One counting aggregate; it names how many rows are invalid.
    """
    bad = df.filter(~all_finite(spec.numeric) | all_finite(spec.numeric).isNull()).count()
    if bad:
        raise ValueError(f"{spec.name}: {bad} rows hold a null, NaN or infinite predictor or target")


def target_rows(df: DataFrame, spec: TableSpec, group: str) -> DataFrame:
    """Unique samples with a finite target, as (key, group, target)."""
    rows = df.select(col(spec.key), col(group), col(spec.target)).filter(is_finite(F.col(spec.target)))
    return unique_samples(rows, spec.key)
