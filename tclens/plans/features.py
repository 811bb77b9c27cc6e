"""Feature jobs: the target split, assembled vectors, scaling and moments.

Scaling constants come from one distributed per-column summary (p numbers);
the scaled values are computed on the executors and returned in long form,
one row per sample and predictor, so no vector leaves a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tclens.functions.columns import sql_double, sql_name, sql_string
from tclens.operators.moments import column_ranges, value_or_none
from tclens.session import new_output_dir
from tclens.plans.study import Study
from tclens.sources import tables
from tclens.sources.local import local_frame


def long_form(rows: DataFrame, key: str, values: list[tuple[int, str, str]], value_name: str) -> DataFrame:
    """(key, position, feature, value) for every row and listed SQL expression, via one generator."""
    entries = ", ".join(
        f"named_struct('position', {i}, 'feature', {sql_string(name)}, '{value_name}', CAST({expr} AS DOUBLE))"
        for i, name, expr in values
    )
    return rows.selectExpr(sql_name(key), f"inline(array({entries}))")


def preview_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 samples of the descriptor table by id, as stored, to look at after loading."""
    table, spec = tables.descriptors(spark, data_dir)
    return tables.preview(tables.unique_samples(table), spec.key)


def split_target(study: Study) -> tuple[DataFrame, DataFrame]:
    """(key, target) and the predictor table (key and predictors), over the same analysis rows."""
    target = study.project(study.target)
    predictors = study.rows.drop(study.target)
    return target, predictors


def split_target_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target side of the descriptor table; the predictor side is written beside it, to ``predictors``."""
    target, predictors = split_target(Study.descriptors(spark, data_dir))
    out_dir = new_output_dir(spark, "split_target")
    predictors.write.parquet(f"{out_dir}/predictors")
    target.write.parquet(f"{out_dir}/target")
    return spark.read.schema(target.schema).parquet(f"{out_dir}/target")


def assemble_features_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 81 descriptor predictors of each sample as one array of doubles, in table order."""
    study = Study.descriptors(spark, data_dir)
    packed = ", ".join(f"CAST({sql_name(c)} AS DOUBLE)" for c in study.predictors)
    return study.rows.selectExpr(sql_name(study.key), f"array({packed}) AS features")


def _non_zero(study: Study) -> str:
    """SQL for the non-zero predictor entries of a row, as an array of (position, element, amount)."""
    entries = ", ".join(
        f"named_struct('position', {i}, 'element', {sql_string(c)}, 'amount', CAST({sql_name(c)} AS DOUBLE))"
        for i, c in enumerate(study.predictors)
    )
    return f"filter(array({entries}), e -> e.amount != 0)"


def sparse_entries(study: Study) -> DataFrame:
    """The non-zero predictor entries of each sample: (key, position, name, value)."""
    return study.rows.selectExpr(sql_name(study.key), f"inline({_non_zero(study)})")


def sparse_rows(study: Study) -> DataFrame:
    """(key, positions, values): each sample's non-zero predictor entries as two arrays, empty where all are zero."""
    rows = study.rows.selectExpr(sql_name(study.key), f"{_non_zero(study)} AS entries")
    return rows.selectExpr(sql_name(study.key), "entries.position AS positions", "entries.amount AS values")


def assemble_features_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse element vectors: one row per sample and non-zero element."""
    return sparse_entries(Study.compositions(spark, data_dir))


def standardized(study: Study) -> DataFrame:
    """(key, position, feature, z) with z = (x - mean) / sample std, 0 for constant predictors."""
    m = study.column_stats
    std = m.std
    values = [
        (i, f, "0.0D" if std[i] == 0 else f"({sql_name(f)} - {sql_double(m.mean[i])}) / {sql_double(std[i])}")
        for i, f in enumerate(study.predictors)
    ]
    return long_form(study.rows, study.key, values, "z")


def standardize_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every descriptor predictor centred and divided by its sample standard deviation."""
    return standardized(Study.descriptors(spark, data_dir))


def standardize_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element amount centred and scaled; zeros become non-zero."""
    return standardized(Study.compositions(spark, data_dir))


def feature_moments(study: Study) -> DataFrame:
    """Mean and sample standard deviation per predictor, from one JVM-side vector aggregate."""
    m = study.column_stats
    std = m.std
    data = [
        (i, f, value_or_none(m.mean[i]), value_or_none(std[i]) if m.n >= 2 else None)
        for i, f in enumerate(study.predictors)
    ]
    return local_frame(study.spark, data, "position int, feature string, mean double, std double")


def feature_moments_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each descriptor predictor."""
    return feature_moments(Study.descriptors(spark, data_dir))


def feature_moments_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each element amount."""
    return feature_moments(Study.compositions(spark, data_dir))


def minmax_scaled(study: Study) -> DataFrame:
    """(key, position, feature, scaled) mapping each predictor onto [0, 1]; 0.5 when constant."""
    lo, hi = column_ranges(study.rows, study.predictors)
    values = []
    for i, f in enumerate(study.predictors):
        if hi[i] == lo[i]:
            values.append((i, f, "0.5D"))
        else:
            values.append((i, f, f"({sql_name(f)} - {sql_double(lo[i])}) / {sql_double(hi[i] - lo[i])}"))
    return long_form(study.rows, study.key, values, "scaled")


def minmax_scale_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each descriptor predictor mapped onto 0 to 1 by its range over the analysis rows."""
    return minmax_scaled(Study.descriptors(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) for the queries above.
# Analysis rows: unique samples whose predictors and target are all finite.

SPLIT_TARGET_DESCRIPTORS_SQL = """
SELECT DISTINCT sample_id, critical_temp
FROM descriptors WHERE isfinite(COLUMNS(* EXCLUDE (sample_id)))
"""

ASSEMBLE_FEATURES_COMPOSITIONS_SQL = """
WITH a AS (
    SELECT DISTINCT * EXCLUDE (material) FROM compositions
    WHERE isfinite(COLUMNS(* EXCLUDE (sample_id, material)))
),
cells AS (UNPIVOT a ON COLUMNS(* EXCLUDE (sample_id, critical_temp)) INTO NAME element VALUE amount)
SELECT cells.sample_id, CAST(c.ordinal_position - 2 AS INTEGER) AS position, cells.element, cells.amount
FROM cells JOIN information_schema.columns c
  ON c.table_name = 'compositions' AND c.column_name = cells.element
WHERE cells.amount <> 0
"""

STANDARDIZE_DESCRIPTORS_SQL = """
WITH a AS (SELECT DISTINCT * FROM descriptors WHERE isfinite(COLUMNS(* EXCLUDE (sample_id)))),
cells AS (UNPIVOT a ON COLUMNS(* EXCLUDE (sample_id, critical_temp)) INTO NAME feature VALUE x),
stats AS (SELECT feature, avg(x) AS m, stddev_samp(x) AS s FROM cells GROUP BY feature)
SELECT cells.sample_id, CAST(c.ordinal_position - 2 AS INTEGER) AS position, cells.feature,
       CASE WHEN stats.s = 0 THEN 0.0 ELSE (cells.x - stats.m) / stats.s END AS z
FROM cells JOIN stats USING (feature)
JOIN information_schema.columns c ON c.table_name = 'descriptors' AND c.column_name = cells.feature
"""

STANDARDIZE_COMPOSITIONS_SQL = """
WITH a AS (
    SELECT DISTINCT * EXCLUDE (material) FROM compositions
    WHERE isfinite(COLUMNS(* EXCLUDE (sample_id, material)))
),
cells AS (UNPIVOT a ON COLUMNS(* EXCLUDE (sample_id, critical_temp)) INTO NAME feature VALUE x),
stats AS (SELECT feature, avg(x) AS m, stddev_samp(x) AS s FROM cells GROUP BY feature)
SELECT cells.sample_id, CAST(c.ordinal_position - 2 AS INTEGER) AS position, cells.feature,
       CASE WHEN stats.s = 0 THEN 0.0 ELSE (cells.x - stats.m) / stats.s END AS z
FROM cells JOIN stats USING (feature)
JOIN information_schema.columns c ON c.table_name = 'compositions' AND c.column_name = cells.feature
"""

FEATURE_MOMENTS_DESCRIPTORS_SQL = """
WITH a AS (SELECT DISTINCT * FROM descriptors WHERE isfinite(COLUMNS(* EXCLUDE (sample_id)))),
cells AS (UNPIVOT a ON COLUMNS(* EXCLUDE (sample_id, critical_temp)) INTO NAME feature VALUE x)
SELECT CAST(c.ordinal_position - 2 AS INTEGER) AS position, c.column_name AS feature,
       avg(x) AS mean, stddev_samp(x) AS std
FROM information_schema.columns c LEFT JOIN cells ON c.column_name = cells.feature
WHERE c.table_name = 'descriptors' AND c.column_name NOT IN ('sample_id', 'critical_temp')
GROUP BY c.ordinal_position, c.column_name
"""

FEATURE_MOMENTS_COMPOSITIONS_SQL = """
WITH a AS (
    SELECT DISTINCT * EXCLUDE (material) FROM compositions
    WHERE isfinite(COLUMNS(* EXCLUDE (sample_id, material)))
),
cells AS (UNPIVOT a ON COLUMNS(* EXCLUDE (sample_id, critical_temp)) INTO NAME feature VALUE x)
SELECT CAST(c.ordinal_position - 2 AS INTEGER) AS position, c.column_name AS feature,
       avg(x) AS mean, stddev_samp(x) AS std
FROM information_schema.columns c LEFT JOIN cells ON c.column_name = cells.feature
WHERE c.table_name = 'compositions' AND c.column_name NOT IN ('sample_id', 'critical_temp', 'material')
GROUP BY c.ordinal_position, c.column_name
"""

MINMAX_SCALE_DESCRIPTORS_SQL = """
WITH a AS (SELECT DISTINCT * FROM descriptors WHERE isfinite(COLUMNS(* EXCLUDE (sample_id)))),
cells AS (UNPIVOT a ON COLUMNS(* EXCLUDE (sample_id, critical_temp)) INTO NAME feature VALUE x),
stats AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM cells GROUP BY feature)
SELECT cells.sample_id, CAST(c.ordinal_position - 2 AS INTEGER) AS position, cells.feature,
       CASE WHEN stats.hi = stats.lo THEN 0.5 ELSE (cells.x - stats.lo) / (stats.hi - stats.lo) END AS scaled
FROM cells JOIN stats USING (feature)
JOIN information_schema.columns c ON c.table_name = 'descriptors' AND c.column_name = cells.feature
"""

PREVIEW_DESCRIPTORS_SQL = "SELECT DISTINCT * FROM descriptors ORDER BY sample_id LIMIT 20"
