"""Splits, samples, weights and epoch orders: exact counts and independence from partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skysift.operators import sampling as sm


def _units(spark, sizes):
    # made-up object ids, a block of consecutive ids per class
    rows = [(1_000_000 + 1000 * c + k, name) for c, (name, n) in enumerate(sizes.items()) for k in range(n)]
    return spark.createDataFrame(rows, "objid long, morph_class string")


def test_split_counts_are_exact(spark):
    sizes = {"Elliptical": 7595, "Irregular": 261, "Spiral": 1198, "Lonely": 1}
    split = sm.stratified_split(_units(spark, sizes)).collect()
    counts = Counter((r["morph_class"], r["split"]) for r in split)
    for c, n in sizes.items():
        held = (3 * n + 5) // 10
        test = (held + 1) // 2
        assert counts[(c, "test")] == test
        assert counts[(c, "val")] == held - test
        assert counts[(c, "train")] == n - held
    assert counts[("Elliptical", "test")] == 1140 and counts[("Irregular", "test")] == 39
    assert counts[("Spiral", "test")] == 180


def test_split_ignores_partitioning(spark):
    units = _units(spark, {"A": 300, "B": 40})
    one = {r["objid"]: r["split"] for r in sm.stratified_split(units.repartition(1)).collect()}
    many = {r["objid"]: r["split"] for r in sm.stratified_split(units.repartition(7, "objid")).collect()}
    assert one == many


def test_class_weights_example(spark):
    units = _units(spark, {"A": 6, "B": 3, "C": 1})
    got = {r["morph_class"]: r["weight"] for r in sm.class_weights(units).collect()}
    assert got["A"] == pytest.approx(0.555556, abs=1e-6)
    assert got["B"] == pytest.approx(1.111111, abs=1e-6)
    assert got["C"] == pytest.approx(3.333333, abs=1e-6)


def test_epoch_orders_are_permutations(spark):
    units = _units(spark, {"A": 100}).select("objid", F.lit(1.0).alias("weight"))
    rows = sm.epoch_orders(units, 3).collect()
    for e in (1, 2, 3):
        pos = sorted(r["position"] for r in rows if r["epoch"] == e)
        assert pos == list(range(1, 101))
        assert max(r["batch"] for r in rows if r["epoch"] == e) == 4
    first = [r["objid"] for r in sorted((r for r in rows if r["epoch"] == 1), key=lambda r: r["position"])]
    second = [r["objid"] for r in sorted((r for r in rows if r["epoch"] == 2), key=lambda r: r["position"])]
    assert first != second


def test_sample_per_class(spark):
    units = _units(spark, {"A": 50, "B": 2})
    a = sm.sample_per_class(units.repartition(3)).collect()
    b = sm.sample_per_class(units.repartition(1)).collect()
    assert Counter(r["morph_class"] for r in a) == {"A": 4, "B": 2}
    assert sorted(r["objid"] for r in a) == sorted(r["objid"] for r in b)


def test_standard_scale_law(spark, sf01):
    import numpy as np
    from skysift.plans.training_sets import standard_scale
    scaled = np.array([r["scaled"] for r in standard_scale(spark, sf01).collect()], dtype=np.float64)
    assert np.allclose(scaled.mean(axis=0), 0.0, atol=1e-4)
    std = scaled.std(axis=0)
    assert np.all((np.abs(std - 1.0) < 1e-3) | (std < 1e-6))


def test_split_class_distribution_matches_split(spark, sf01):
    from skysift.plans.training_sets import split_class_distribution, stratified_split
    split = Counter((r["split"], r["morph_class"]) for r in stratified_split(spark, sf01).collect())
    dist = {(r["split"], r["morph_class"]): r for r in split_class_distribution(spark, sf01).collect()}
    assert {k: v["n"] for k, v in dist.items()} == dict(split)
    for s in {k[0] for k in dist}:
        assert sum(v["pct"] for k, v in dist.items() if k[0] == s) == pytest.approx(100.0)


@pytest.mark.parametrize("name,sql", [("class_weights", "CLASS_WEIGHTS_SQL"), ("standard_scale", "STANDARD_SCALE_SQL"),
                                      ("split_class_distribution", "SPLIT_CLASS_DISTRIBUTION_SQL")])
def test_fixed_results_match_reference_sql(spark, sf01, name, sql):
    from skysift.plans import training_sets as ts
    from tests.compare import assert_same
    assert_same(getattr(ts, name)(spark, sf01), getattr(ts, sql), sf01, rel=1e-5, abs_tol=1e-5)
