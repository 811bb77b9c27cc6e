"""Exploration jobs: correlation matrices, box-plot statistics, outliers,
approximate quantiles and distinct counts, and binned feature-target grids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import bin_index, col, range_normalize, sql_name, sql_string, trim_blank
from tclens.operators.correlation import correlated_pairs_frame, correlation_frame, target_correlation_frame
from tclens.operators.moments import column_ranges
from tclens.operators.quantiles import approx_quantiles, exact_quantiles, quantile_column, quantiles_of_ranked, ranked_values
from tclens.plans.study import Study
from tclens.session import new_output_dir
from tclens.sources import tables
from tclens.sources.local import local_frame

GROUP = "number_of_elements"
QUARTILES = [0.25, 0.5, 0.75]
WHISKER = 1.5
# The weighted geometric means the density grids set against the target.
DENSITY_FEATURES = [
    "wtd_gmean_atomic_mass",
    "wtd_gmean_fie",
    "wtd_gmean_atomic_radius",
    "wtd_gmean_Density",
    "wtd_gmean_ElectronAffinity",
    "wtd_gmean_FusionHeat",
    "wtd_gmean_ThermalConductivity",
    "wtd_gmean_Valence",
]


def property_columns(study: Study, prop: str) -> list[str]:
    """The summary statistics of one property, in table order (e.g. all ``*_atomic_mass``)."""
    return [c for c in study.predictors if c.endswith("_" + prop)]


def correlation_of(study: Study, names: list[str] | None = None) -> DataFrame:
    return correlation_frame(study.spark, study.predictor_moments, names)


def correlation_atomic_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the ten atomic-mass statistics."""
    study = Study.descriptors(spark, data_dir)
    return correlation_of(study, property_columns(study, "atomic_mass"))


def correlation_electron_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the ten electron-affinity statistics."""
    study = Study.descriptors(spark, data_dir)
    return correlation_of(study, property_columns(study, "ElectronAffinity"))


def correlation_matrix_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of descriptor predictors."""
    return correlation_of(Study.descriptors(spark, data_dir))


def correlation_matrix_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of element amounts."""
    return correlation_of(Study.compositions(spark, data_dir))


def target_correlation_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor predictors ranked by the strength of their correlation with critical temperature."""
    study = Study.descriptors(spark, data_dir)
    return target_correlation_frame(spark, study.moments, study.target)


def target_correlation_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements ranked by the strength of correlation between amount and critical temperature."""
    study = Study.compositions(spark, data_dir)
    return target_correlation_frame(spark, study.moments, study.target)


def correlated_pairs_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor pairs with |correlation| of at least 0.9."""
    study = Study.descriptors(spark, data_dir)
    return correlated_pairs_frame(spark, study.predictor_moments, 0.9)


# Up to so many groups, their fences are sent to every task.
FEW_GROUPS = 10_000


def box_stats(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per ``group``: exact quartiles, whiskers and outlier counts.

    All are read from the counts of distinct values, never from the rows again.
    """
    ranked = ranked_values(rows, group, value)
    q = quantiles_of_ranked(ranked, QUARTILES)
    fences = q.select(
        "g",
        "n",
        quantile_column(0.25).alias("q1"),
        quantile_column(0.5).alias("median"),
        quantile_column(0.75).alias("q3"),
    ).withColumns(
        {
            "lo": F.col("q1") - WHISKER * (F.col("q3") - F.col("q1")),
            "hi": F.col("q3") + WHISKER * (F.col("q3") - F.col("q1")),
        }
    )
    v = F.col("v")
    # One row per group: a small side that adaptive execution broadcasts.
    tails = (
        ranked.select("g", "v", F.col("n").alias("times")).join(fences.select("g", "lo", "hi"), "g")
        .groupBy("g")
        .agg(
            F.min(F.when(v >= F.col("lo"), v)).alias("inner_low"),
            F.max(F.when(v <= F.col("hi"), v)).alias("inner_high"),
            F.sum(F.when((v < F.col("lo")) | (v > F.col("hi")), F.col("times")).otherwise(0)).alias("n_outliers"),
        )
    )
    return fences.join(tails, "g").select(
        F.col("g").alias(group),
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        F.least("q1", "inner_low").alias("whisker_low"),
        F.greatest("q3", "inner_high").alias("whisker_high"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def box_outliers(rows: DataFrame, key: str, group: str, value: str) -> DataFrame:
    """Rows strictly beyond their group's fences, with the side they passed."""
    q = exact_quantiles(rows, group, value, [0.25, 0.75])
    iqr = quantile_column(0.75) - quantile_column(0.25)
    fences = q.select(group, (quantile_column(0.25) - WHISKER * iqr).alias("lo"), (quantile_column(0.75) + WHISKER * iqr).alias("hi"))
    found = fences.limit(FEW_GROUPS + 1).collect()
    if len(found) <= FEW_GROUPS:  # then the rows are compared where they are, without a shuffle on the group
        fences = F.broadcast(local_frame(rows.sparkSession, found, fences.schema))
    v = F.col(value)
    return (
        rows.join(fences, group)
        .filter((v < F.col("lo")) | (v > F.col("hi")))
        .select(key, group, value, F.when(v < F.col("lo"), "low").otherwise("high").alias("side"))
    )


def _target_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, tables.TableSpec]:
    df, spec = tables.descriptors(spark, data_dir)
    return tables.target_rows(df, spec, GROUP), spec


def box_stats_by_element_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of critical temperature for each number of elements."""
    rows, spec = _target_rows(spark, data_dir)
    return box_stats(rows, GROUP, spec.target)


def box_outliers_by_element_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose critical temperature lies beyond their element-count group's fences."""
    rows, spec = _target_rows(spark, data_dir)
    return box_outliers(rows, spec.key, GROUP, spec.target)


def box_stats_approx_by_element_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per element count from mergeable sketches (bounded memory per group)."""
    rows, spec = _target_rows(spark, data_dir)
    q = approx_quantiles(rows, GROUP, spec.target, QUARTILES)
    return q.select(
        GROUP,
        F.col("n").cast("long").alias("n"),
        quantile_column(0.25).alias("q1"),
        quantile_column(0.5).alias("median"),
        quantile_column(0.75).alias("q3"),
    )


def feature_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every descriptor predictor, as chart bin edges."""
    study = Study.descriptors(spark, data_dir)
    entries = ", ".join(
        f"named_struct('position', {i}, 'feature', {sql_string(f)}, 'value', CAST({sql_name(f)} AS DOUBLE))"
        for i, f in enumerate(study.predictors)
    )
    long = study.rows.selectExpr(f"inline(array({entries}))")
    deciles = [k / 10 for k in range(1, 10)]
    q = approx_quantiles(long.withColumn("pf", F.struct("position", "feature")), "pf", "value", deciles)
    return q.select(
        F.col("pf.position").alias("position"),
        F.col("pf.feature").alias("feature"),
        F.inline(F.array(*[F.struct(F.lit(k + 1).alias("decile"), quantile_column(d).alias("value")) for k, d in enumerate(deciles)])),
    )


def distinct_materials_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and an HLL estimate of distinct trimmed formulas, merged from partial sketches."""
    df, _ = tables.compositions(spark, data_dir)
    m = trim_blank(F.col("material"))
    named = df.select(m.alias("material")).filter(F.col("material").isNotNull() & (F.col("material") != ""))
    partial = named.groupBy((F.spark_partition_id() % 64).alias("salt")).agg(
        F.hll_sketch_agg("material", 14).alias("sk"), F.count(F.lit(1)).alias("n")
    )
    return partial.agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("long").alias("n_distinct"),
    )


def feature_target_density(study: Study, features: list[str] | None = None, n_bins: int = 20) -> DataFrame:
    """(feature, x_bin, y_bin, n): binned joint counts of each feature against the target."""
    feats = features or [f for f in DENSITY_FEATURES if f in study.predictors]
    rows = study.project(*[col(c) for c in (*feats, study.target)])
    lo, hi = column_ranges(rows, feats + [study.target])
    y = bin_index(col(study.target), F.lit(float(lo[-1])), F.lit(float(hi[-1])), n_bins)
    cells = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                bin_index(col(f), F.lit(float(lo[i])), F.lit(float(hi[i])), n_bins).alias("x_bin"),
            )
            for i, f in enumerate(feats)
        ]
    )
    return (
        rows.select(y.alias("y_bin"), F.inline(cells))
        .groupBy("feature", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("feature", "x_bin", "y_bin", "n")
    )


def feature_target_density_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 grids of critical temperature against the eight weighted geometric means."""
    return feature_target_density(Study.descriptors(spark, data_dir))


def range_normalize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical temperature mapped from 0..100 onto 0..1 for colouring (unique samples)."""
    df, spec = tables.descriptors(spark, data_dir)
    rows = tables.unique_samples(df.select(spec.key, spec.target), spec.key)
    return rows.select(spec.key, range_normalize(F.col(spec.target), 0.0, 100.0).alias("scaled"))


def explore(study: Study, out_dir: str) -> DataFrame:
    """The exploration run over the analysis rows.

    Writes the atomic-mass and electron-affinity correlation matrices and the
    feature-target density grids under ``out_dir`` and returns the box-plot
    statistics of the target per element count.
    """
    spark = study.spark
    correlation_of(study, property_columns(study, "atomic_mass")).write.mode("overwrite").parquet(
        f"{out_dir}/correlation_atomic_mass"
    )
    correlation_of(study, property_columns(study, "ElectronAffinity")).write.mode("overwrite").parquet(
        f"{out_dir}/correlation_electron_affinity"
    )
    feature_target_density(study).write.mode("overwrite").partitionBy("feature").parquet(f"{out_dir}/feature_target_density")
    box = box_stats(study.project(GROUP, study.target), GROUP, study.target)
    box.write.mode("overwrite").parquet(f"{out_dir}/box_stats")
    return spark.read.parquet(f"{out_dir}/box_stats")


def explore_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics by element count; correlation matrices and density grids are written alongside."""
    return explore(Study.descriptors(spark, data_dir), new_output_dir(spark, "explore"))



# Reference SQL (DuckDB, tables as views under their names) for the queries above.
# Analysis rows: unique samples whose predictors and target are all finite.

_DESCRIPTOR_CELLS = """
WITH a AS (SELECT DISTINCT * FROM descriptors WHERE isfinite(COLUMNS(* EXCLUDE (sample_id)))),
cells AS (UNPIVOT a ON COLUMNS(* EXCLUDE (sample_id, critical_temp)) INTO NAME feature VALUE x)
"""

_PAIR_CORRELATION = """
, computed AS (
    SELECT p.feature AS feature_a, q.feature AS feature_b,
           CASE WHEN stddev_pop(p.x) = 0 OR stddev_pop(q.x) = 0 THEN NULL ELSE corr(p.x, q.x) END AS corr
    FROM cells p JOIN cells q ON p.sample_id = q.sample_id
    GROUP BY p.feature, q.feature
),
names AS (
    SELECT column_name AS feature, ordinal_position AS pos FROM information_schema.columns
    WHERE table_name = '{table}' AND column_name NOT IN ('sample_id', 'critical_temp', 'material')
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.pos AS pos_a, b.pos AS pos_b
    FROM names a JOIN names b ON a.feature LIKE '{pattern}' AND b.feature LIKE '{pattern}'
)
"""

_MATRIX = """
SELECT pairs.feature_a, pairs.feature_b, computed.corr
FROM pairs LEFT JOIN computed USING (feature_a, feature_b)
"""

_COMPOSITION_CELLS = """
WITH a AS (
    SELECT DISTINCT * EXCLUDE (material) FROM compositions
    WHERE isfinite(COLUMNS(* EXCLUDE (sample_id, material)))
),
cells AS (UNPIVOT a ON COLUMNS(* EXCLUDE (sample_id, critical_temp)) INTO NAME feature VALUE x)
"""

CORRELATION_ATOMIC_MASS_SQL = (
    _DESCRIPTOR_CELLS + _PAIR_CORRELATION.format(table="descriptors", pattern="%_atomic_mass") + _MATRIX
)

CORRELATION_ELECTRON_AFFINITY_SQL = (
    _DESCRIPTOR_CELLS + _PAIR_CORRELATION.format(table="descriptors", pattern="%_ElectronAffinity") + _MATRIX
)

CORRELATION_MATRIX_DESCRIPTORS_SQL = _DESCRIPTOR_CELLS + _PAIR_CORRELATION.format(table="descriptors", pattern="%") + _MATRIX

CORRELATION_MATRIX_COMPOSITIONS_SQL = (
    _COMPOSITION_CELLS + _PAIR_CORRELATION.format(table="compositions", pattern="%") + _MATRIX
)

_TARGET_CORRELATION = """
, c AS (
    SELECT feature,
           CASE WHEN stddev_pop(x) = 0 OR stddev_pop(critical_temp) = 0 THEN NULL ELSE corr(x, critical_temp) END AS corr
    FROM cells GROUP BY feature
),
names AS (
    SELECT column_name AS feature, ordinal_position AS pos FROM information_schema.columns
    WHERE table_name = '{table}' AND column_name NOT IN ('sample_id', 'critical_temp', 'material')
)
SELECT CAST(names.pos - 2 AS INTEGER) AS position, names.feature, c.corr,
       CAST(row_number() OVER (ORDER BY abs(c.corr) DESC NULLS LAST, names.pos) AS INTEGER) AS rank
FROM names LEFT JOIN c USING (feature)
"""

TARGET_CORRELATION_DESCRIPTORS_SQL = _DESCRIPTOR_CELLS + _TARGET_CORRELATION.format(table="descriptors")

TARGET_CORRELATION_COMPOSITIONS_SQL = _COMPOSITION_CELLS + _TARGET_CORRELATION.format(table="compositions")

CORRELATED_PAIRS_DESCRIPTORS_SQL = (
    _DESCRIPTOR_CELLS
    + _PAIR_CORRELATION.format(table="descriptors", pattern="%")
    + """
SELECT pairs.feature_a, pairs.feature_b, computed.corr
FROM pairs JOIN computed USING (feature_a, feature_b)
WHERE pairs.pos_a < pairs.pos_b AND abs(computed.corr) >= 0.9
"""
)

_TARGET_ROWS = """
WITH r AS (
    SELECT DISTINCT sample_id, number_of_elements, critical_temp
    FROM descriptors WHERE isfinite(critical_temp)
),
q AS (
    SELECT number_of_elements, count(*) AS n,
           quantile_cont(critical_temp, 0.25) AS q1,
           quantile_cont(critical_temp, 0.5) AS median,
           quantile_cont(critical_temp, 0.75) AS q3
    FROM r GROUP BY number_of_elements
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
"""

BOX_STATS_BY_ELEMENT_COUNT_SQL = _TARGET_ROWS + """
SELECT f.number_of_elements, f.n, f.q1, f.median, f.q3,
       least(f.q1, min(r.critical_temp) FILTER (WHERE r.critical_temp >= f.lo)) AS whisker_low,
       greatest(f.q3, max(r.critical_temp) FILTER (WHERE r.critical_temp <= f.hi)) AS whisker_high,
       count(*) FILTER (WHERE r.critical_temp < f.lo OR r.critical_temp > f.hi) AS n_outliers
FROM f JOIN r USING (number_of_elements)
GROUP BY f.number_of_elements, f.n, f.q1, f.median, f.q3
"""

BOX_OUTLIERS_BY_ELEMENT_COUNT_SQL = _TARGET_ROWS + """
SELECT r.sample_id, r.number_of_elements, r.critical_temp,
       CASE WHEN r.critical_temp < f.lo THEN 'low' ELSE 'high' END AS side
FROM r JOIN f USING (number_of_elements)
WHERE r.critical_temp < f.lo OR r.critical_temp > f.hi
"""

RANGE_NORMALIZE_TARGET_SQL = """
SELECT DISTINCT sample_id,
       CASE WHEN critical_temp IS NULL OR isnan(critical_temp) THEN NULL
            ELSE least(greatest(critical_temp / 100.0, 0.0), 1.0) END AS scaled
FROM descriptors
"""

FEATURE_TARGET_DENSITY_SQL = """
WITH a AS (SELECT DISTINCT * FROM descriptors WHERE isfinite(COLUMNS(* EXCLUDE (sample_id)))),
cells AS (
    UNPIVOT (SELECT sample_id, critical_temp, COLUMNS('^wtd_gmean_') FROM a)
    ON COLUMNS('^wtd_gmean_') INTO NAME feature VALUE x
),
b AS (
    SELECT feature, x, critical_temp,
           min(x) OVER (PARTITION BY feature) AS xlo, max(x) OVER (PARTITION BY feature) AS xhi,
           min(critical_temp) OVER () AS ylo, max(critical_temp) OVER () AS yhi
    FROM cells
)
SELECT feature,
       CAST(CASE WHEN xhi = xlo THEN 1 ELSE least(1 + floor(20 * (x - xlo) / (xhi - xlo)), 20) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN yhi = ylo THEN 1 ELSE least(1 + floor(20 * (critical_temp - ylo) / (yhi - ylo)), 20) END AS INTEGER) AS y_bin,
       count(*) AS n
FROM b GROUP BY ALL
"""
