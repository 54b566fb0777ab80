"""Catalog jobs against their reference SQL, plus edge cases of the operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skysift.plans import catalog as cat
from tests.compare import assert_same

CASES = [
    ("select_survey_targets", cat.SURVEY_TARGETS_SQL),
    ("select_survey_targets_faint", cat.SURVEY_TARGETS_FAINT_SQL),
    ("join_photo_spec", cat.JOIN_PHOTO_SPEC_SQL),
    ("cone_search", cat.CONE_SEARCH_SQL),
    ("read_votes", cat.READ_VOTES_SQL),
    ("label_votes", cat.LABEL_VOTES_SQL),
    ("sky_crossmatch", cat.SKY_CROSSMATCH_SQL),
    ("build_labelled_catalog", cat.BUILD_LABELLED_CATALOG_SQL),
    ("build_labelled_catalog_by_id", cat.BUILD_LABELLED_CATALOG_BY_ID_SQL),
    ("headline_class_summary", cat.HEADLINE_CLASS_SUMMARY_SQL),
    ("class_distribution", cat.CLASS_DISTRIBUTION_SQL),
    ("colour_concentration", cat.COLOUR_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(cat, name)(spark, sf01), sql, sf01)


def test_crossmatch_seam_and_pole(spark):
    from skysift.operators.crossmatch import nearest_within
    left = spark.createDataFrame([(1, 359.99995, 0.0), (2, 10.0, 89.9999), (3, 50.0, 10.0), (4, None, 1.0)],
                                 "objid long, ra double, dec double")
    # made-up positions: one across the 0/360 seam, one near the pole, one far away
    right = spark.createDataFrame([(10, 0.0001, 0.0), (11, 190.0, 89.99985), (12, 50.01, 10.0),
                                   (13, 0.00005, 0.0)], "rid long, ra double, dec double")
    got = {r["objid"]: (r["rid"], r["sep_arcsec"]) for r in nearest_within(left, right, ["objid"], "rid").collect()}
    assert set(got) == {1, 2}
    assert got[1][0] == 13 and got[1][1] == pytest.approx(0.36, abs=1e-6)
    assert got[2][0] == 11 and got[2][1] < 1.0


def test_crossmatch_plan_has_no_nested_loop(spark, sf01):
    plan = cat.sky_crossmatch(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_vote_rule_edges(spark):
    from skysift.operators.labels import morph_class
    # made-up vote fractions covering each rule: smooth, disk, spiral, votes -> expected
    rows = [
        (0.9, 0.0, 0.0, 10, "Uncertain"), (0.9, 0.0, 0.0, None, "Elliptical"), (0.85, 0.85, 0.0, 30, "Lenticular"),
        (0.0, 0.9, 0.9, 30, "Spiral"), (0.0, 0.9, None, 30, "Irregular"), (0.0, 0.9, float("nan"), 30, "Irregular"),
        (float("nan"), 0.5, 0.5, 30, "Uncertain"), (0.8, 0.0, 0.0, 20, "Elliptical")]
    df = spark.createDataFrame([r[:4] for r in rows], "s double, d double, sp double, v long")
    got = [r[0] for r in df.select(morph_class(F.col("s"), F.col("d"), F.col("sp"), F.col("v"))).collect()]
    assert got == [r[4] for r in rows]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, name, sql):
    import os
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    assert_same(getattr(cat, name)(spark, odd), sql, odd)


def test_separation_across_the_seam_and_at_small_angles(spark):
    from skysift.functions.sky import separation_deg
    df = spark.createDataFrame([(359.9, 0.0, 0.1, 0.0), (10.0, 20.0, 10.0, 20.0 + 1 / 3600)],
                               "ra1 double, dec1 double, ra2 double, dec2 double")
    got = [r[0] for r in df.select(separation_deg("ra1", "dec1", "ra2", "dec2")).collect()]
    assert got[0] == pytest.approx(0.2, abs=1e-12)
    assert got[1] * 3600 == pytest.approx(1.0, rel=1e-9)
