"""Principal component jobs: loadings, variance, scores and binned maps.

The fit needs one distributed pass (the moments); scores and maps are
projections and aggregations over the analysis rows on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import bin_index, col
from tclens.operators.pca import PcaFit, fit_pca, loadings_frame, rank_loadings, score_columns, variance_frame
from tclens.plans.study import Study, empty_without_rows, require_rows
from tclens.sources.local import local_frame

K = 5


def pca_of(study: Study, k: int = K) -> PcaFit:
    """Components of the standardized predictors; needs two analysis rows for a sample covariance."""
    require_rows(study, 2)
    return fit_pca(study.predictor_moments, k)


def pca_loadings(study: Study, k: int = K) -> DataFrame:
    return loadings_frame(study.spark, pca_of(study, k))


@empty_without_rows("component int, position int, feature string, loading double")
def pca_loadings_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the first five components of the standardized descriptors."""
    return pca_loadings(Study.descriptors(spark, data_dir))


@empty_without_rows("component int, position int, feature string, loading double")
def pca_loadings_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the first five components of the standardized element amounts."""
    return pca_loadings(Study.compositions(spark, data_dir))


def pca_scores(study: Study, k: int = K) -> DataFrame:
    return study.project(*score_columns(pca_of(study, k)))


@empty_without_rows("sample_id bigint, pc_0 double, pc_1 double, pc_2 double, pc_3 double, pc_4 double")
def pca_scores_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample projected onto the first five descriptor components."""
    return pca_scores(Study.descriptors(spark, data_dir))


@empty_without_rows("sample_id bigint, pc_0 double, pc_1 double, pc_2 double, pc_3 double, pc_4 double")
def pca_scores_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample projected onto the first five element-amount components."""
    return pca_scores(Study.compositions(spark, data_dir))


@empty_without_rows("component int, ratio double")
def pca_explained_variance_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance of each of the first five descriptor components."""
    study = Study.descriptors(spark, data_dir)
    return variance_frame(spark, pca_of(study))


@empty_without_rows("component int, ratio double")
def pca_explained_variance_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance of each of the first five element-amount components."""
    study = Study.compositions(spark, data_dir)
    return variance_frame(spark, pca_of(study))


@empty_without_rows("total_ratio double", (None,))
def pca_total_variance_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of descriptor variance kept by the first five components together."""
    fit = pca_of(Study.descriptors(spark, data_dir))
    return local_frame(spark, [(fit.total_ratio,)], "total_ratio double")


def top_loadings(study: Study, n: int = 5, k: int = K) -> DataFrame:
    ranked = rank_loadings(loadings_frame(study.spark, pca_of(study, k)))
    return ranked.filter(F.col("rank") <= n).select("component", "rank", "feature", "loading")


@empty_without_rows("component int, rank int, feature string, loading double")
def top_loadings_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest descriptors of each of the first five components."""
    return top_loadings(Study.descriptors(spark, data_dir))


@empty_without_rows("component int, rank int, feature string, loading double")
def top_loadings_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest elements of each of the first five components."""
    return top_loadings(Study.compositions(spark, data_dir))


def pca_report(study: Study, k: int = K) -> DataFrame:
    """Loadings ranked per component with each component's and the total variance share."""
    fit = pca_of(study, k)
    ranked = rank_loadings(loadings_frame(study.spark, fit))
    ratios = variance_frame(study.spark, fit)
    return ranked.join(F.broadcast(ratios), "component").select(
        "component", "rank", "position", "feature", "loading", "ratio", F.lit(fit.total_ratio).alias("total_ratio")
    )


@empty_without_rows("component int, rank int, position int, feature string, loading double, ratio double, total_ratio double")
def pca_report_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five components of the standardized descriptors, variance shares and ranked loadings."""
    return pca_report(Study.descriptors(spark, data_dir))


@empty_without_rows("component int, rank int, position int, feature string, loading double, ratio double, total_ratio double")
def pca_report_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five components of the standardized element amounts (formula text dropped)."""
    return pca_report(Study.compositions(spark, data_dir))


@empty_without_rows("component int, corr double")
def component_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each of the first five descriptor scores with critical temperature.

    cov(pc_i, y) = sum_j v_ij cov(z_j, y), so the correlation follows from the
    moments without another pass: corr = sum_j v_ij r_j / sqrt(eigenvalue_i).
    """
    study = Study.descriptors(spark, data_dir)
    fit = pca_of(study)
    corr = np.nan_to_num(study.moments.corr(), nan=0.0)
    yi = study.moments.columns.index(study.target)
    r = corr[: len(study.predictors), yi]
    out = []
    for i in range(fit.k):
        lam = fit.eigenvalues[i]
        value = float(fit.components[:, i] @ r / np.sqrt(lam)) if lam > 0 and study.moments.std()[yi] > 0 else None
        out.append((i, value))
    return local_frame(spark, out, "component int, corr double")


def _bounds(df: DataFrame, names: list[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column: one small aggregate, a handful of numbers to the driver."""
    row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(names)], *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(names)]).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(names)}


def _binned(value: str, bounds: tuple[float, float], n_bins: int):
    lo, hi = bounds
    return bin_index(F.col(value), F.lit(lo), F.lit(hi), n_bins)


def score_density(
    study: Study,
    axes: list[tuple[int, int]] | list[tuple[int, int, int]],
    n_bins: int,
    k: int = K,
    color: str | None = None,
) -> DataFrame:
    """Binned counts and the mean of a colouring column over score axes; each view a set of components.

    ``color`` is any column of the analysis rows (the target by default, whose
    mean is named ``mean_temp``; another column's mean is ``mean_<column>``).
    """
    fit = pca_of(study, k)
    color = color or study.target
    mean_name = "mean_temp" if color == study.target else f"mean_{color}"
    scored = study.project(col(color).alias("_c"), *score_columns(fit)).withColumnRenamed("_c", color)
    used = sorted({a for view in axes for a in view})
    bounds = _bounds(scored, [f"pc_{a}" for a in used])
    names = ["x_bin", "y_bin", "z_bin"]
    views = [
        F.struct(
            F.lit(",".join(str(a) for a in view)).alias("view"),
            *[_binned(f"pc_{a}", bounds[f"pc_{a}"], n_bins).alias(names[d]) for d, a in enumerate(view)],
        )
        for view in axes
    ]
    exploded = scored.select(F.col(color).alias("_color"), F.inline(F.array(*views)))
    dims = names[: len(axes[0])]
    return exploded.groupBy("view", *dims).agg(F.count(F.lit(1)).alias("n"), F.avg("_color").alias(mean_name))


@empty_without_rows("x_bin int, y_bin int, n bigint, mean_temp double")
def pca_density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 map of descriptor samples on components 0 and 1 with mean critical temperature."""
    return score_density(Study.descriptors(spark, data_dir), [(0, 1)], 20).drop("view")


@empty_without_rows("x_bin int, y_bin int, n bigint, mean_temp double")
def pca_density_2d_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 map of composition samples on components 0 and 1 with mean critical temperature."""
    return score_density(Study.compositions(spark, data_dir), [(0, 1)], 20).drop("view")


@empty_without_rows("view string, x_bin int, y_bin int, z_bin int, n bigint, mean_temp double")
def pca_density_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 x 10 x 10 maps of descriptor samples on components (0, 1, 2) and (2, 3, 4)."""
    return score_density(Study.descriptors(spark, data_dir), [(0, 1, 2), (2, 3, 4)], 10)


@empty_without_rows("view string, x_bin int, y_bin int, z_bin int, n bigint, mean_temp double")
def pca_density_3d_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 x 10 x 10 maps of composition samples on components (0, 1, 2) and (2, 3, 4)."""
    return score_density(Study.compositions(spark, data_dir), [(0, 1, 2), (2, 3, 4)], 10)


def component_profile(study: Study, n_bins: int = 50) -> DataFrame:
    """Target statistics along the first component, in equal-width bins."""
    fit = pca_of(study, 1)
    scored = study.project(col(study.target), *score_columns(fit))
    bounds = _bounds(scored, ["pc_0"])
    return scored.groupBy(_binned("pc_0", bounds["pc_0"], n_bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(study.target).alias("min_temp"),
        F.avg(study.target).alias("mean_temp"),
        F.max(study.target).alias("max_temp"),
    )


@empty_without_rows("bin int, n bigint, min_temp double, mean_temp double, max_temp double")
def component_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical temperature along the first descriptor component, in 50 bins."""
    return component_profile(Study.descriptors(spark, data_dir))


@empty_without_rows("bin int, n bigint, min_temp double, mean_temp double, max_temp double")
def component_target_profile_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical temperature along the first element-amount component, in 50 bins."""
    return component_profile(Study.compositions(spark, data_dir))

