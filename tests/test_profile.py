"""Profile jobs against their reference SQL, and the rank laws of approximate quantiles."""

from __future__ import annotations

import pytest
from tests.compare import assert_same


def test_exact_quantiles_match_numpy_when_a_group_spans_many_ranges(spark):
    import numpy as np
    from skysift.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(1)
    # made-up values: a heavy repeated value, a few NaNs and two groups
    vals = np.concatenate([rng.normal(size=3000), np.full(1000, 0.25), [float("nan")] * 5])
    rows = [("a", float(v)) for v in vals] + [("b", float(v)) for v in range(7)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    finally:
        spark.conf.set(coalesce, before)
    clean = vals[~np.isnan(vals)]
    for q in qs:
        assert got[("a", q)] == pytest.approx(np.quantile(clean, q), abs=1e-12)
        assert got[("b", q)] == pytest.approx(np.quantile(np.arange(7.0), q), abs=1e-12)


def test_feature_table_matches_reference_sql(spark, sf01):
    from skysift.plans import cleaning as cj
    assert_same(cj.build_feature_table(spark, sf01), cj.BUILD_FEATURE_TABLE_SQL, sf01)
