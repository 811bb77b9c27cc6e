"""Studies of CSV files: line positions for any number of splits, and the report against a plain fit."""

import glob

import numpy as np
import pandas as pd
import pytest

from tclens.operators.moments import fold_moments_of_array
from tclens.operators.regression import fit_linear, grid_search
from tclens.plans.files import file_report, study_files, study_of_file
from tclens.sources.csv import numbered_lines


@pytest.fixture
def csv_file(tmp_path):
    """Made-up measurements in three files: equal lines, missing and junk values, and a column of text."""
    r = np.random.default_rng(5)
    x = r.normal(size=(900, 3)).round(3)
    table = pd.DataFrame(x, columns=["In", "b", "c"])
    table["critical_temp"] = (2 * x[:, 0] - x[:, 2] + 0.1 * r.normal(size=900)).round(3)
    table["material"] = [f"M{i}" for i in range(900)]
    table.iloc[401:440] = table.iloc[400].to_numpy()
    table["b"] = table.b.astype(object)
    table.loc[7, "b"], table.loc[8, "b"], table.loc[9, "In"] = "n/a", np.nan, np.inf
    for i in range(3):
        table[300 * i : 300 * (i + 1)].to_csv(tmp_path / f"part-{i}.csv", index=False)
    return str(tmp_path), table


@pytest.mark.parametrize("split", ["128m", "4k", "700b"])
def test_positions_do_not_depend_on_splits(spark, csv_file, split):
    path, table = csv_file
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = numbered_lines(spark, path, "at").select("at", "material").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.material for r in sorted(rows, key=lambda r: r.at)] == table.material.tolist()
    assert sorted(r.at for r in rows) == list(range(900))


def test_report_matches_a_plain_fit(spark, csv_file, tmp_path):
    path, table = csv_file
    rows = {r.feature: r for r in study_files(spark, {"made_up": path}).collect()}
    names = ["In", "b", "c", "critical_temp"]
    values = table[names].apply(pd.to_numeric, errors="coerce").to_numpy(dtype=float)
    fine = np.isfinite(values).all(axis=1)
    assert fine.sum() == 897
    moments = fold_moments_of_array(values[fine], names, np.arange(900)[fine] % 5)
    grid = grid_search(moments, "critical_temp")
    _, reg_param, alpha, r2 = grid.settings[grid.best]
    fit = fit_linear(moments.of(), "critical_temp", reg_param, alpha)
    assert list(rows) == [f for f in sorted(fit.features, key=lambda f: -abs(fit.coefficients[names.index(f)]))]
    for i, name in enumerate(fit.features):
        row = rows[name]
        assert (row.source, row.position, row.reg_param, row.elastic_net_param) == ("made_up", i, reg_param, alpha)
        assert [row.coefficient, row.intercept, row.mean_r2] == pytest.approx([fit.coefficients[i], fit.intercept, r2])

    out = str(tmp_path / "out")
    file_report(study_of_file(spark, path, "made_up"), out)
    assert spark.read.parquet(f"{out}/grid").count() == 15
    assert spark.read.parquet(f"{out}/explained_variance").count() == 3
    scores = spark.read.parquet(f"{out}/scores").toPandas().set_index("line").sort_index()
    assert scores.index.tolist() == np.flatnonzero(fine).tolist()
    assert scores.critical_temp.tolist() == values[fine][:, 3].tolist()
    assert len(glob.glob(f"{out}/loadings/*.parquet")) > 0


def test_file_without_valid_rows_has_no_report(spark, tmp_path):
    pd.DataFrame({"a": [np.nan, np.nan], "critical_temp": [1.0, 2.0]}).to_csv(tmp_path / "t.csv", index=False)
    assert study_files(spark, {"empty": str(tmp_path / "t.csv")}).count() == 0
