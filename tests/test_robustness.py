"""Inputs that are late, long, tied or concentrated, and outputs written beside a job's result."""

import datetime as dt
import glob
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import PCA, MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression

from tclens.operators.quantiles import exact_quantiles
from tclens.operators.regression import fit_path, is_optimal, l1_path
from tclens.plans import exploration, features, models
from tclens.plans.custom import custom_pipeline, vector_long_form
from tclens.plans.study import Study
from tclens.plans.uploads import infer_schema, upload_quarantine
from tclens.session import shared_dir
from tclens.sources.uploads import split_fields
from tclens.streaming.ingest import current_versions, hourly_counts, run_to_end, stream_quarantine_counts

UPLOADS = "file_name string, line_no int, sent_at timestamp, received_at timestamp, line string"


def delivery(number, received, rows, sent=None):
    """Made-up upload lines of one file."""
    name = f"lab001/upload_{number}_descriptors.csv"
    lines = ["sample_id,number_of_elements,critical_temp", *rows]
    return [(name, i + 1, sent or received, received, line) for i, line in enumerate(lines)]


def test_late_and_repeated_deliveries(spark):
    source, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    day = dt.datetime(2026, 5, 10, 12)
    early = delivery(2, day - dt.timedelta(days=9), ["2,3,20.5", "3,3,oops"])
    for i, rows in enumerate([delivery(1, day, ["1,2,10.0"]), delivery(3, day, ["4,2,1.0"]), early, early]):
        spark.createDataFrame(rows, UPLOADS).coalesce(1).write.mode("append").parquet(source)
        run_to_end(spark, source, root)
    assert {(x.sample_id, x.critical_temp) for x in current_versions(spark, root).collect()} == {(1, 10.0), (2, 20.5), (4, 1.0)}
    assert sorted((x.valid_lines, x.bad_lines) for x in hourly_counts(spark, root).collect()) == [(1, 1), (2, 0)]


def test_streams_read_files_and_folders_alike(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/upload_lines.parquet")
    folder = tempfile.mkdtemp()
    lines.repartition(3).write.parquet(f"{folder}/upload_lines.parquet")
    whole = {tuple(x) for x in stream_quarantine_counts(spark, sf001).collect()}
    assert whole and whole == {tuple(x) for x in stream_quarantine_counts(spark, folder).collect()}


def test_very_long_fields_and_clean_uploads(spark):
    long = "x" * 100_000
    frame = spark.createDataFrame([(f'1,"{long},y",{long},',)], "line string")
    assert frame.select(split_fields(frame.line).alias("f")).first().f == ["1", f"{long},y", long, ""]
    folder = tempfile.mkdtemp()
    rows = delivery(1, dt.datetime(2026, 5, 10), ["1,2,10.0"])
    spark.createDataFrame(rows, UPLOADS).write.parquet(f"{folder}/upload_lines.parquet")
    assert upload_quarantine(spark, folder).count() == 0
    huge = spark.createDataFrame(delivery(1, dt.datetime(2026, 5, 10), ["1,2,1e999"]), UPLOADS)
    assert {x.column_name: x.inferred_type for x in infer_schema(huge).collect()}["critical_temp"] == "double"


def test_lasso_with_tied_and_dependent_predictors():
    r = np.random.default_rng(1)
    x = r.normal(size=(300, 6))
    x = np.hstack([x, x[:, :3], x[:, :1] + x[:, 1:2], -x[:, 3:4]])
    y = x[:, 0] - 2 * x[:, 3] + 0.1 * r.normal(size=300)
    x = (x - x.mean(0)) / x.std(0)
    Q, c = x.T @ x / 300, x.T @ (y - y.mean()) / 300
    for penalty, w in zip([1.0, 0.1, 1e-3, 1e-5], l1_path(Q, c, [1.0, 0.1, 1e-3, 1e-5])):
        assert is_optimal(Q, c, penalty, w) and np.abs(w).max() < 10


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_composition_fits_match_spark_ml(spark, data_root, size):
    study = Study.compositions(spark, f"{data_root}/{size}")
    rows = VectorAssembler(inputCols=list(study.predictors), outputCol="x").transform(study.rows).select("x", study.target).cache()
    for alpha in (0.5, 1.0):
        for lam, fit in zip([0.5, 1.0], fit_path(study.moments, study.target, [0.5, 1.0], alpha)):
            ml = LinearRegression(featuresCol="x", labelCol=study.target, regParam=lam, elasticNetParam=alpha, tol=1e-12, maxIter=2000).fit(rows)
            x = np.array(rows.select(vector_to_array("x").alias("x")).toPandas().x.tolist())
            ours = x @ np.array(fit.coefficients) + fit.intercept
            theirs = x @ ml.coefficients.toArray() + ml.intercept
            assert np.abs(ours - theirs).max() < 1e-2


def test_quantiles_of_a_common_value(spark):
    r = np.random.default_rng(2)
    values = np.concatenate([np.full(500, 3.25), r.normal(size=400), [1e6, -1e6]])
    frame = spark.createDataFrame([(1, float(v)) for v in values] + [(2, 5.0), (3, None)], "g int, v double")
    got = {x.g: x for x in exact_quantiles(frame, "g", "v", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    assert [got[1][i] for i in range(2, 7)] == pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.9, 1]).tolist())
    assert got[2].n == 1 and set(got) == {1, 2}


def written(spark, label, table):
    base = shared_dir(spark).removeprefix("file:")
    return spark.read.parquet(max(glob.glob(f"{base}/{label}-*/{table}"), key=os.path.getmtime))


def test_outputs_beside_the_results(spark, sf001):
    target = features.split_target_descriptors(spark, sf001)
    predictors = written(spark, "split_target", "predictors")
    assert predictors.count() == target.count() and len(predictors.columns) == 82
    report = models.regression_report_standardized(spark, sf001).toPandas()
    grid = written(spark, "regression-descriptors", "grid").toPandas()
    assert len(grid) == 15 and grid[grid.best].mean_r2.item() == report.mean_r2[0] == grid.mean_r2.max()
    plain = models.regression_report_descriptors(spark, sf001).toPandas().set_index("feature")
    study = Study.descriptors(spark, sf001)
    deviation = study.rows.toPandas()[list(study.predictors)].std()
    want = plain.coefficient * deviation
    assert np.allclose(report.set_index("feature").coefficient[want.index], want)
    assert report.coefficient.abs().is_monotonic_decreasing


def test_combined_report(spark, sf001):
    report = models.regression_report_combined(spark, sf001).toPandas()
    assert len(report) == 167 and set(report.position) == set(range(167)) and report.scaled.abs().is_monotonic_decreasing


def test_density_holds_every_sample(spark, sf001):
    study = Study.descriptors(spark, sf001)
    grid = exploration.feature_target_density(study, ["wtd_gmean_Valence"], 10).toPandas()
    rows = study.rows.toPandas()
    counts, _, _ = np.histogram2d(rows.wtd_gmean_Valence, rows.critical_temp, bins=10)
    assert grid.n.sum() == len(rows) and abs(np.sort(grid.n)[::-1][:5] - np.sort(counts.ravel())[::-1][:5]).max() <= 2


def test_custom_stages_of_every_kind(spark, sf001):
    study = Study.compositions(spark, sf001)
    chosen = ["O", "Cu", "Ba"]
    rows = study.rows.toPandas().set_index("sample_id")
    assembler = VectorAssembler(inputCols=chosen, outputCol="features")
    scored, out = custom_pipeline(study, assembler=assembler)
    got = vector_long_form(scored, study.key, out).toPandas().pivot(index="sample_id", columns="position", values="value")
    want = (rows[chosen] - rows[chosen].mean()) / rows[chosen].std()
    assert np.allclose(got.loc[want.index], want)
    scored, out = custom_pipeline(study, assembler, MinMaxScaler(inputCol="features", outputCol="scaled"))
    got = vector_long_form(scored, study.key, out).toPandas()
    assert out == "scaled" and got.value.min() == 0 and got.value.max() == 1
    scored, out = custom_pipeline(
        study, assembler, StandardScaler(inputCol="features", outputCol="s", withMean=True), PCA(k=2, inputCol="s", outputCol="pc")
    )
    got = vector_long_form(scored, study.key, out).toPandas().pivot(index="sample_id", columns="position", values="value")
    assert np.allclose(np.sort(got.var())[::-1], np.sort(np.linalg.eigvalsh(want.corr()))[::-1][:2])
