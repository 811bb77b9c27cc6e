"""Each query with a SQL statement of its result, checked against DuckDB on the same tables."""

import pytest

from tclens.plans import exploration, features, models, quality, uploads

from helpers import assert_rows_close, duck

CASES = {
    "repeated_samples": (quality.repeated_samples, quality.REPEATED_SAMPLES_SQL),
    "column_quality_descriptors": (quality.column_quality_descriptors, quality.COLUMN_QUALITY_DESCRIPTORS_SQL),
    "column_quality_compositions": (quality.column_quality_compositions, quality.COLUMN_QUALITY_COMPOSITIONS_SQL),
    "composition_descriptor_consistency": (
        quality.composition_descriptor_consistency,
        quality.COMPOSITION_DESCRIPTOR_CONSISTENCY_SQL,
    ),
    "material_replicates": (quality.material_replicates, quality.MATERIAL_REPLICATES_SQL),
    "element_prevalence": (quality.element_prevalence, quality.ELEMENT_PREVALENCE_SQL),
    "preview_descriptors": (features.preview_descriptors, features.PREVIEW_DESCRIPTORS_SQL),
    "split_target_descriptors": (features.split_target_descriptors, features.SPLIT_TARGET_DESCRIPTORS_SQL),
    "assemble_features_compositions": (
        features.assemble_features_compositions,
        features.ASSEMBLE_FEATURES_COMPOSITIONS_SQL,
    ),
    "standardize_descriptors": (features.standardize_descriptors, features.STANDARDIZE_DESCRIPTORS_SQL),
    "standardize_compositions": (features.standardize_compositions, features.STANDARDIZE_COMPOSITIONS_SQL),
    "feature_moments_descriptors": (features.feature_moments_descriptors, features.FEATURE_MOMENTS_DESCRIPTORS_SQL),
    "feature_moments_compositions": (features.feature_moments_compositions, features.FEATURE_MOMENTS_COMPOSITIONS_SQL),
    "minmax_scale_descriptors": (features.minmax_scale_descriptors, features.MINMAX_SCALE_DESCRIPTORS_SQL),
    "correlation_atomic_mass": (exploration.correlation_atomic_mass, exploration.CORRELATION_ATOMIC_MASS_SQL),
    "correlation_electron_affinity": (
        exploration.correlation_electron_affinity,
        exploration.CORRELATION_ELECTRON_AFFINITY_SQL,
    ),
    "correlation_matrix_descriptors": (
        exploration.correlation_matrix_descriptors,
        exploration.CORRELATION_MATRIX_DESCRIPTORS_SQL,
    ),
    "correlation_matrix_compositions": (
        exploration.correlation_matrix_compositions,
        exploration.CORRELATION_MATRIX_COMPOSITIONS_SQL,
    ),
    "target_correlation_descriptors": (
        exploration.target_correlation_descriptors,
        exploration.TARGET_CORRELATION_DESCRIPTORS_SQL,
    ),
    "target_correlation_compositions": (
        exploration.target_correlation_compositions,
        exploration.TARGET_CORRELATION_COMPOSITIONS_SQL,
    ),
    "correlated_pairs_descriptors": (
        exploration.correlated_pairs_descriptors,
        exploration.CORRELATED_PAIRS_DESCRIPTORS_SQL,
    ),
    "box_stats_by_element_count": (exploration.box_stats_by_element_count, exploration.BOX_STATS_BY_ELEMENT_COUNT_SQL),
    "box_outliers_by_element_count": (
        exploration.box_outliers_by_element_count,
        exploration.BOX_OUTLIERS_BY_ELEMENT_COUNT_SQL,
    ),
    "range_normalize_target": (exploration.range_normalize_target, exploration.RANGE_NORMALIZE_TARGET_SQL),
    "feature_target_density": (exploration.feature_target_density_descriptors, exploration.FEATURE_TARGET_DENSITY_SQL),
    "kfold_assign": (models.kfold_assign, models.KFOLD_ASSIGN_SQL),
    "late_uploads_by_lab": (uploads.late_uploads_by_lab, uploads.LATE_UPLOADS_BY_LAB_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = fn(spark, data_dir)
    cols, want = duck(data_dir, sql)
    assert cols == df.columns
    got = [tuple(r) for r in df.collect()]
    assert_rows_close(got, want, rel=1e-7, abs_tol=1e-9)
