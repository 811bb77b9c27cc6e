"""Exact and approximate group quantiles and the box-plot statistics built on them."""

import numpy as np
import pytest

from tclens.operators.quantiles import approx_quantiles, exact_quantiles
from tclens.plans import exploration


def _frame(spark, groups):
    rows = [(i, g, float(v)) for i, (g, v) in enumerate((g, v) for g, vs in groups.items() for v in vs)]
    return spark.createDataFrame(rows, "sample_id long, g int, v double")


def test_box_fixtures(spark):
    df = _frame(spark, {1: [1, 2, 3, 4, 5, 100], 2: [1, 1, 1, 100]})
    stats = {r.g: r for r in exploration.box_stats(df, "g", "v").collect()}
    a, b = stats[1], stats[2]
    assert (a.q1, a.median, a.q3) == pytest.approx((2.25, 3.5, 4.75))
    assert (a.whisker_low, a.whisker_high, a.n_outliers, a.n) == (1.0, 5.0, 1, 6)
    assert (b.q1, b.median, b.q3) == pytest.approx((1.0, 1.0, 25.75))
    assert b.whisker_high == pytest.approx(25.75)
    assert b.n_outliers == 1
    outliers = exploration.box_outliers(df, "sample_id", "g", "v").collect()
    assert sorted((r.g, r.v, r.side) for r in outliers) == [(1, 100.0, "high"), (2, 100.0, "high")]


def test_hot_group_over_many_partitions_is_exact(spark):
    rng = np.random.default_rng(3)
    hot = np.round(rng.exponential(10.0, 20000), 2)  # many repeated values
    cold = rng.normal(size=7)
    df = _frame(spark, {0: hot, 1: cold, 2: [5.0]}).repartition(16)
    got = {r.g: r for r in exact_quantiles(df, "g", "v", [0.1, 0.25, 0.5, 0.9]).collect()}
    for g, values in [(0, hot), (1, cold), (2, [5.0])]:
        want = np.percentile(values, [10, 25, 50, 90])
        assert [got[g].q_0_1, got[g].q_0_25, got[g].q_0_5, got[g].q_0_9] == pytest.approx(list(want), rel=1e-12)
        assert got[g].n == len(values)


def test_exact_quantiles_ignore_partitioning(spark):
    rng = np.random.default_rng(11)
    df = _frame(spark, {g: rng.normal(size=200) for g in range(5)})
    a = sorted(tuple(r) for r in exact_quantiles(df.repartition(1), "g", "v", [0.25, 0.75]).collect())
    b = sorted(tuple(r) for r in exact_quantiles(df.repartition(13), "g", "v", [0.25, 0.75]).collect())
    assert a == b


def test_approx_quantiles_are_values_within_rank_error(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=50000)
    df = _frame(spark, {0: values}).repartition(8)
    row = approx_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).first()
    ordered = np.sort(values)
    for p, q in [(0.25, row.q_0_25), (0.5, row.q_0_5), (0.75, row.q_0_75)]:
        assert q in set(values)
        rank = np.searchsorted(ordered, q)
        assert abs(rank - p * len(values)) <= 0.01 * len(values)
    assert row.n == len(values)


def test_approx_box_stats_on_table(spark, sf001):
    exact = {r.number_of_elements: r for r in exploration.box_stats_by_element_count(spark, sf001).collect()}
    approx = exploration.box_stats_approx_by_element_count(spark, sf001).collect()
    assert {r.number_of_elements for r in approx} == set(exact)
    for r in approx:
        assert r.n == exact[r.number_of_elements].n
        assert r.q1 <= r.median <= r.q3


def test_deciles_do_not_decrease(spark, sf001):
    pdf = exploration.feature_deciles_approx(spark, sf001).toPandas()
    assert len(pdf) == 81 * 9
    for _, part in pdf.groupby("position"):
        assert (np.diff(part.sort_values("decile")["value"].to_numpy()) >= 0).all()


def test_distinct_materials_estimate(spark, sf001):
    import pandas as pd

    names = pd.read_parquet(f"{sf001}/compositions.parquet")["material"].dropna().str.strip(" \t")
    names = names[names != ""]
    row = exploration.distinct_materials_approx(spark, sf001).first()
    assert row.n_rows == len(names)
    assert abs(row.n_distinct - names.nunique()) <= 0.05 * names.nunique()


def test_null_values_are_ignored(spark):
    df = spark.createDataFrame(
        [(1, 1, 1.0), (2, 1, None), (3, 1, 3.0), (4, 1, None), (5, 1, 2.0)], "sample_id long, g int, v double"
    )
    row = exact_quantiles(df, "g", "v", [0.0, 0.5, 1.0]).first()
    assert (row.n, row.q_0, row.q_0_5, row.q_1) == (3, 1.0, 2.0, 3.0)
