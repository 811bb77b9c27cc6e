"""Standard errors of coefficients against plain refits without each group."""

import numpy as np
import pandas as pd
import pytest

from tclens.plans.uncertainty import coefficient_uncertainty_descriptors


def ridge(x, y):
    centred, spread = x - x.mean(axis=0), x.std(axis=0)
    return np.linalg.solve(centred.T @ centred / len(y) + np.diag(0.001 / y.std() * spread**2), centred.T @ (y - y.mean()) / len(y))


def write(folder, formulas, scale=1.0):
    """Made-up measurements of the given formulas, with a repeated row and an invalid one."""
    r = np.random.default_rng(4)
    n = len(formulas)
    table = pd.DataFrame({"sample_id": np.arange(n) + 3, "number_of_elements": r.integers(1, 9, n), "x": scale * r.normal(size=n)})
    table["critical_temp"] = 2 * table.x / scale + r.normal(size=n)
    table.loc[4, "x"] = np.inf
    names = pd.DataFrame({"sample_id": table.sample_id, "material": formulas})
    folder.mkdir()
    pd.concat([table, table[:1]]).to_parquet(folder / "descriptors.parquet", index=False)
    names.to_parquet(folder / "compositions.parquet", index=False)
    return str(folder), table.merge(names, on="sample_id")


def test_errors_match_plain_refits(spark, tmp_path):
    formulas = [None if i == 7 else " \t" if i == 8 else f" M{i % 31}\t" for i in range(200)]
    folder, rows = write(tmp_path / "a", formulas)
    rows = rows[np.isfinite(rows.x) & rows.material.notna()]
    rows = rows.assign(material=rows.material.str.strip(" \t"))
    rows = rows[rows.material != ""]
    group = rows.groupby("material").sample_id.transform("min") % 20
    x, y = rows[["number_of_elements", "x"]].to_numpy(float), rows.critical_temp.to_numpy()
    without = np.array([ridge(x[group != g], y[group != g]) for g in sorted(set(group))])
    n = len(without)
    want = np.sqrt((n - 1) / n * ((without - without.mean(axis=0)) ** 2).sum(axis=0))
    got = coefficient_uncertainty_descriptors(spark, folder).orderBy("position").collect()
    assert [r.coefficient for r in got] == pytest.approx(ridge(x, y).tolist())
    assert [r.std_error for r in got] == pytest.approx(want.tolist())
    assert [r.t_value for r in got] == pytest.approx((ridge(x, y) / want).tolist())
    other = coefficient_uncertainty_descriptors(spark, write(tmp_path / "b", formulas, scale=1000.0)[0]).orderBy("position").collect()
    assert [r.t_value for r in other] == pytest.approx([r.t_value for r in got])  # units do not matter


def test_one_group_and_no_rows(spark, tmp_path):
    got = coefficient_uncertainty_descriptors(spark, write(tmp_path / "one", ["A"] * 12)[0]).collect()
    assert len(got) == 2 and {(r.std_error, r.t_value) for r in got} == {(None, None)}
    assert coefficient_uncertainty_descriptors(spark, write(tmp_path / "none", [""] * 12)[0]).count() == 0
