"""Data-quality jobs over the raw tables: repeats, column profiles,
cross-table consistency, formula replicates and element prevalence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import col, finite_or_null, sql_balanced, sql_name, sql_string, trim_blank
from tclens.sources import tables


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys carried by two or more rows (a partial aggregate per key, no skew: repeats are few)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("sample_id"), "n_rows")
    )


def repeated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ids on more than one row of the composition or descriptor table."""
    comp, cspec = tables.compositions(spark, data_dir)
    desc, dspec = tables.descriptors(spark, data_dir)
    return repeated_keys(comp, cspec.key, "compositions").unionByName(repeated_keys(desc, dspec.key, "descriptors"))


def column_quality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, nulls, NaN, infinities and the finite range.

    A generator turns each row into one (position, value) cell per column and
    a grouped aggregate with five functions profiles every column at once:
    partial aggregation keeps one small buffer per column and task, and the
    plan stays compact however wide the table. Integer columns become
    doubles here, so they have no NaN or infinite values.
    """
    entries = ", ".join(
        f"named_struct('position', {i}, 'v', CAST({sql_name(c)} AS DOUBLE))" for i, c in enumerate(columns)
    )
    names = ", ".join(sql_string(c) for c in columns)
    finite = "CASE WHEN isnan(v) OR abs(v) = CAST('Infinity' AS DOUBLE) THEN NULL ELSE v END"
    profile = (
        df.selectExpr(f"inline(array({entries}))")
        .groupBy("position")
        .agg(
            F.expr("count(1)").alias("n_rows"),
            F.expr("count_if(v IS NULL)").alias("n_null"),
            F.expr("count_if(isnan(v))").alias("n_nan"),
            F.expr("count_if(abs(v) = CAST('Infinity' AS DOUBLE))").alias("n_infinite"),
            F.expr(f"min({finite})").alias("min_value"),
            F.expr(f"max({finite})").alias("max_value"),
        )
    )
    return profile.selectExpr(
        "CAST(position AS INT) AS position",
        f"element_at(array({names}), position + 1) AS column_name",
        "CAST(n_rows AS BIGINT) AS n_rows",
        "CAST(n_null AS BIGINT) AS n_null",
        "CAST(n_nan AS BIGINT) AS n_nan",
        "CAST(n_infinite AS BIGINT) AS n_infinite",
        "min_value",
        "max_value",
    )


def column_quality_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every descriptor column, repeats included."""
    df, _ = tables.descriptors(spark, data_dir)
    return column_quality(df, df.columns)


def column_quality_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every numeric composition column (the formula text is left out)."""
    df, spec = tables.compositions(spark, data_dir)
    return column_quality(df, [c for c in df.columns if c not in spec.ignored])


def nonzero_count_sql(names: list[str] | tuple[str, ...]) -> str:
    """SQL count of the named columns not equal to zero (NaN counts as not zero)."""
    return sql_balanced("+", [f"CASE WHEN {sql_name(c)} != 0 THEN 1 ELSE 0 END" for c in names])


def composition_descriptor_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample in either table: presence, element count agreement and temperature difference.

    Both sides are made unique per sample (a shuffle on sample_id), and the
    full outer join reuses that partitioning, so it adds no exchange.
    """
    comp, cspec = tables.compositions(spark, data_dir)
    desc, dspec = tables.descriptors(spark, data_dir)
    c = tables.unique_samples(
        comp.select(
            col(cspec.key),
            F.expr(f"CAST({nonzero_count_sql(cspec.predictors)} AS INT)").alias("nonzero_elements"),
            F.col(cspec.target).alias("c_temp"),
        ),
        cspec.key,
        keyed=True,
    ).withColumn("in_c", F.lit(True))
    d = tables.unique_samples(
        desc.select(col(dspec.key), F.col("number_of_elements").cast("int").alias("number_of_elements"), F.col(dspec.target).alias("d_temp")),
        dspec.key,
        keyed=True,
    ).withColumn("in_d", F.lit(True))
    joined = c.join(d, cspec.key, "full_outer")
    return joined.select(
        F.col(cspec.key).alias("sample_id"),
        F.coalesce("in_c", F.lit(False)).alias("in_compositions"),
        F.coalesce("in_d", F.lit(False)).alias("in_descriptors"),
        "nonzero_elements",
        "number_of_elements",
        (F.col("nonzero_elements") == F.col("number_of_elements")).alias("count_match"),
        (F.col("d_temp") - F.col("c_temp")).alias("temp_difference"),
    )


def material_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed formula: samples, finite temperatures and their spread.

    One formula holds a large share of the rows; the aggregate combines
    partial results map-side, so that formula is spread over all tasks.
    """
    df, spec = tables.compositions(spark, data_dir)
    rows = tables.unique_samples(df.select(col(spec.key), "material", spec.target), spec.key)
    named = rows.select(trim_blank(F.col("material")).alias("material"), finite_or_null(F.col(spec.target)).alias("t"))
    return (
        named.filter(F.col("material").isNotNull() & (F.col("material") != ""))
        .groupBy("material")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.count("t").alias("n_temps"),
            F.avg("t").alias("mean_temp"),
            F.stddev_samp("t").alias("std_temp"),
            F.min("t").alias("min_temp"),
            F.max("t").alias("max_temp"),
        )
    )


def element_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per element: samples containing it, their share, mean temperature and mean amount."""
    df, spec = tables.compositions(spark, data_dir)
    rows = tables.unique_samples(df.selectExpr(*[sql_name(c) for c in (spec.key, *spec.numeric)]), spec.key)
    y = sql_name(spec.target)
    t = f"CASE WHEN isnan({y}) OR abs({y}) = CAST('Infinity' AS DOUBLE) THEN NULL ELSE {y} END"
    entries = ", ".join(
        f"named_struct('position', {i}, 'amount', CAST({sql_name(e)} AS DOUBLE))" for i, e in enumerate(spec.predictors)
    )
    names = ", ".join(sql_string(e) for e in spec.predictors)
    # One cell per sample and element; every sample yields a cell for every
    # element, so each group's row count is the number of samples.
    cells = rows.selectExpr(f"{t} AS t", f"inline(array({entries}))")
    profile = cells.groupBy("position").agg(
        F.expr("count(1)").alias("total"),
        F.expr("count_if(amount > 0 AND NOT isnan(amount))").alias("n"),
        F.expr("avg(CASE WHEN amount > 0 AND NOT isnan(amount) THEN t END)").alias("mean_temp"),
        F.expr("avg(CASE WHEN amount > 0 AND NOT isnan(amount) THEN amount END)").alias("mean_amount"),
    )
    return profile.selectExpr(
        "CAST(position AS INT) AS position",
        f"element_at(array({names}), position + 1) AS element",
        "CAST(n AS BIGINT) AS n_samples",
        "n / total AS share",
        "mean_temp",
        "mean_amount",
    )


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

REPEATED_SAMPLES_SQL = """
SELECT 'compositions' AS table_name, sample_id, count(*) AS n_rows
FROM compositions GROUP BY sample_id HAVING count(*) >= 2
UNION ALL
SELECT 'descriptors' AS table_name, sample_id, count(*) AS n_rows
FROM descriptors GROUP BY sample_id HAVING count(*) >= 2
"""

_COLUMN_PROFILE = """
, names AS (
    SELECT column_name, ordinal_position FROM information_schema.columns
    WHERE table_name = '{table}' AND column_name <> 'material'
),
nulls AS (SELECT count_if(COLUMNS(*) IS NULL) FROM t),
nans AS (SELECT count_if(isnan(COLUMNS(*))) FROM t),
infs AS (SELECT count_if(isinf(COLUMNS(*))) FROM t),
los AS (SELECT min(CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END) FROM t),
his AS (SELECT max(CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END) FROM t),
n_null AS (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE v),
n_nan AS (UNPIVOT nans ON COLUMNS(*) INTO NAME column_name VALUE v),
n_inf AS (UNPIVOT infs ON COLUMNS(*) INTO NAME column_name VALUE v),
lo AS (UNPIVOT los ON COLUMNS(*) INTO NAME column_name VALUE v),
hi AS (UNPIVOT his ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT CAST(names.ordinal_position - 1 AS INTEGER) AS position, names.column_name,
       (SELECT count(*) FROM t) AS n_rows,
       n_null.v AS n_null, n_nan.v AS n_nan, n_inf.v AS n_infinite,
       lo.v AS min_value, hi.v AS max_value
FROM names
JOIN n_null USING (column_name)
JOIN n_nan USING (column_name)
JOIN n_inf USING (column_name)
LEFT JOIN lo USING (column_name)
LEFT JOIN hi USING (column_name)
"""

COLUMN_QUALITY_DESCRIPTORS_SQL = """
WITH t AS (
    SELECT * REPLACE (CAST(sample_id AS DOUBLE) AS sample_id, CAST(number_of_elements AS DOUBLE) AS number_of_elements)
    FROM descriptors
)""" + _COLUMN_PROFILE.format(table="descriptors")

COLUMN_QUALITY_COMPOSITIONS_SQL = """
WITH t AS (SELECT * EXCLUDE (material) REPLACE (CAST(sample_id AS DOUBLE) AS sample_id) FROM compositions)
""" + _COLUMN_PROFILE.format(table="compositions")

COMPOSITION_DESCRIPTOR_CONSISTENCY_SQL = """
WITH c AS (
    SELECT sample_id, any_value(critical_temp) AS c_temp, any_value(nonzero) AS nonzero_elements
    FROM (SELECT sample_id, critical_temp,
                 CAST(list_count(list_filter(list_value(*COLUMNS(* EXCLUDE (sample_id, critical_temp, material))),
                                             lambda x: x <> 0)) AS INTEGER) AS nonzero
          FROM compositions)
    GROUP BY sample_id
),
d AS (
    SELECT sample_id, any_value(number_of_elements) AS number_of_elements, any_value(critical_temp) AS d_temp
    FROM descriptors GROUP BY sample_id
)
SELECT coalesce(c.sample_id, d.sample_id) AS sample_id,
       c.sample_id IS NOT NULL AS in_compositions,
       d.sample_id IS NOT NULL AS in_descriptors,
       c.nonzero_elements,
       CAST(d.number_of_elements AS INTEGER) AS number_of_elements,
       c.nonzero_elements = d.number_of_elements AS count_match,
       d.d_temp - c.c_temp AS temp_difference
FROM c FULL OUTER JOIN d ON c.sample_id = d.sample_id
"""

MATERIAL_REPLICATES_SQL = """
WITH u AS (SELECT DISTINCT sample_id, material, critical_temp FROM compositions),
m AS (
    SELECT regexp_replace(material, '^[ \\t]+|[ \\t]+$', '', 'g') AS material,
           CASE WHEN isfinite(critical_temp) THEN critical_temp END AS t
    FROM u
)
SELECT material, count(*) AS n_samples, count(t) AS n_temps, avg(t) AS mean_temp,
       stddev_samp(t) AS std_temp, min(t) AS min_temp, max(t) AS max_temp
FROM m WHERE material IS NOT NULL AND material <> ''
GROUP BY material
"""

ELEMENT_PREVALENCE_SQL = """
WITH u AS (SELECT DISTINCT * EXCLUDE (material) FROM compositions),
total AS (SELECT count(*) AS n FROM u),
cells AS (
    UNPIVOT u ON COLUMNS(* EXCLUDE (sample_id, critical_temp)) INTO NAME element VALUE amount
)
SELECT CAST(c.ordinal_position - 2 AS INTEGER) AS position, c.column_name AS element,
       count(cells.amount) FILTER (WHERE cells.amount > 0) AS n_samples,
       count(cells.amount) FILTER (WHERE cells.amount > 0) / (SELECT n FROM total) AS share,
       avg(cells.critical_temp) FILTER (WHERE cells.amount > 0 AND isfinite(cells.critical_temp)) AS mean_temp,
       avg(cells.amount) FILTER (WHERE cells.amount > 0) AS mean_amount
FROM information_schema.columns c
LEFT JOIN cells ON cells.element = c.column_name
WHERE c.table_name = 'compositions' AND c.column_name NOT IN ('sample_id', 'critical_temp', 'material')
GROUP BY c.ordinal_position, c.column_name
"""
