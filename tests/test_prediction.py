"""Predictions of uploads and of formulas kept out of the fit, against a plain NumPy ridge."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tclens.plans.prediction import score_uploads, unseen_material_errors


def ridge(x, y, reg_param=0.001):
    centred, spread = x - x.mean(axis=0), x.std(axis=0)
    penalty = np.diag(reg_param / y.std() * spread**2)
    b = np.linalg.solve(centred.T @ centred / len(y) + penalty, centred.T @ (y - y.mean()) / len(y))
    return lambda rows: y.mean() + (rows - x.mean(axis=0)) @ b


@pytest.fixture
def study_dir(tmp_path):
    """Made-up measurements: 60 samples of 13 formulas, two repeated, one without a value, one without a formula."""
    r = np.random.default_rng(3)
    n = 60
    table = pd.DataFrame({"sample_id": np.arange(n) + 7, "number_of_elements": r.integers(1, 9, n), "x": r.normal(size=n)})
    table["critical_temp"] = 3 * table.x + table.number_of_elements + r.normal(size=n)
    table.loc[5, "x"] = np.nan
    formulas = pd.DataFrame({"sample_id": table.sample_id, "material": [f" F{i % 13}\t" for i in range(n)]})
    formulas.loc[9, "material"] = " "
    pd.concat([table, table[:2]]).to_parquet(tmp_path / "descriptors.parquet", index=False)
    pd.concat([formulas, formulas[:2]]).to_parquet(tmp_path / "compositions.parquet", index=False)
    return tmp_path, table.dropna(), formulas


def test_formulas_are_predicted_without_their_own_samples(spark, study_dir):
    folder, table, formulas = study_dir
    rows = table.merge(formulas, on="sample_id")
    rows["material"] = rows.material.str.strip()
    rows = rows[rows.material != ""]
    rows["fold"] = rows.groupby("material").sample_id.transform("min") % 5
    features = ["number_of_elements", "x"]
    got = {r.material: r for r in unseen_material_errors(spark, str(folder)).collect()}
    assert set(got) == set(rows.material)
    for material, group in rows.groupby("material"):
        fold = group.fold.iloc[0]
        others = rows[rows.fold != fold]
        want = ridge(others[features].to_numpy(float), others.critical_temp.to_numpy())(group[features].to_numpy(float)).mean()
        row = got[material]
        assert (row.fold, row.n_samples) == (fold, len(group))
        assert row.prediction == pytest.approx(want) and row.error == pytest.approx(group.critical_temp.mean() - want)


def test_uploads_are_scored_in_their_current_version(spark, study_dir):
    folder, table, _ = study_dir
    day = dt.datetime(2024, 5, 1)
    lines = ["sample_id,number_of_elements,x,critical_temp", "7,3,0.5,9.0", "500,2,,4.0", "501,2,1.5,", "502,2,oops,1"]
    sent = [(day, lines), (day + dt.timedelta(days=1), [lines[0], "7,4,0.25,8.0"])]
    uploads = [("lab/a_descriptors.csv", i, at, at, line) for at, part in sent for i, line in enumerate(part, 1)]
    schema = "file_name string, line_no int, sent_at timestamp, received_at timestamp, line string"
    spark.createDataFrame(uploads, schema).write.parquet(str(folder / "upload_lines.parquet"))
    predict = ridge(table[["number_of_elements", "x"]].to_numpy(float), table.critical_temp.to_numpy())
    got = {r.sample_id: r for r in score_uploads(spark, str(folder)).collect()}
    assert set(got) == {7, 500, 501}
    assert (got[7].in_table, got[7].measured_temp, got[7].line_no) == (True, 8.0, 2)
    assert got[7].prediction == pytest.approx(predict(np.array([4, 0.25])))
    assert not got[500].in_table and got[500].prediction is None
    assert got[501].measured_temp is None and got[501].prediction == pytest.approx(predict(np.array([2, 1.5])))
