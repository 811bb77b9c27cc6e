"""Sources: CSV reading, column selection and the analysis rows."""

import os
import tempfile

import pytest

from tclens.sources import tables
from tclens.sources.csv import read_csv


def test_csv_types_and_empty_field(spark):
    folder = tempfile.mkdtemp(prefix="tclens-csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write("n,x,name\n1,0.5,A1\n2,,B2\n")
    df = read_csv(spark, path)
    assert df.schema.simpleString() == "struct<n:int,x:double,name:string>"
    assert [tuple(r) for r in df.orderBy("n").collect()] == [(1, 0.5, "A1"), (2, None, "B2")]


def test_drop_and_select_check_names(spark):
    df = spark.createDataFrame([(1, 2.0, "a")], "sample_id long, x double, material string")
    assert tables.drop_columns(df, ["material"]).columns == ["sample_id", "x"]
    assert tables.select_columns(df, ["x", "sample_id"]).columns == ["x", "sample_id"]
    with pytest.raises(ValueError):
        tables.drop_columns(df, ["nope"])
    with pytest.raises(ValueError):
        tables.select_columns(df, ["nope"])


def test_preview_is_ordered_by_key(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(50, 0, -1)], "sample_id long, x double")
    assert [r.sample_id for r in tables.preview(df, n=3).collect()] == [1, 2, 3]


def test_analysis_rows_drop_copies_and_invalid_values(spark):
    nan, inf = float("nan"), float("inf")
    # Made-up rows for the test: a copy, a null, a NaN and an infinity.
    df = spark.createDataFrame(
        [(1, 1.0, 2.0), (1, 1.0, 2.0), (2, None, 1.0), (3, nan, 1.0), (4, 1.0, inf), (5, 0.0, -1.0)],
        "sample_id long, x double, critical_temp double",
    )
    spec = tables.spec_from_schema(df, "t")
    rows = tables.analysis_rows(df, spec)
    assert sorted(r.sample_id for r in rows.collect()) == [1, 5]


def test_predictors_follow_table_order(spark, sf001):
    _, dspec = tables.descriptors(spark, sf001)
    _, cspec = tables.compositions(spark, sf001)
    assert dspec.predictors[0] == "number_of_elements" and len(dspec.predictors) == 81
    assert dspec.predictors[1] == "mean_atomic_mass" and dspec.predictors[-1] == "wtd_std_Valence"
    assert len(cspec.predictors) == 86 and cspec.predictors[:3] == ("H", "He", "Li")
    assert "material" not in cspec.predictors


def test_strict_mode_rejects_invalid_rows(spark):
    from tclens.plans.study import Study

    nan = float("nan")
    # Made-up rows for the test: one NaN predictor and one null target.
    df = spark.createDataFrame(
        [(1, 1.0, 2.0), (2, nan, 1.0), (3, 2.0, None), (4, 3.0, 4.0)], "sample_id long, x double, critical_temp double"
    )
    spec = tables.spec_from_schema(df, "t")
    with pytest.raises(ValueError, match="2 rows"):
        Study(spark, df, spec, strict=True)
    assert Study(spark, df, spec).rows.count() == 2
