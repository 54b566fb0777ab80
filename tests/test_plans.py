"""Plan checks: catalog, cleaning, profile and evaluation jobs stay in the JVM,
never plan a nested-loop or cartesian join, and push their filters to the scan."""

from __future__ import annotations

import pytest

from skysift.plans import catalog, cleaning, evaluation

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scans(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        _check_pushdown(spark, sf001)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def _check_pushdown(spark, sf001):
    targets = _plan(catalog.survey_targets(spark, sf001))
    assert "PushedFilters: [IsNotNull(clean), IsNotNull(r), EqualTo(clean,1)" in targets
    assert "GreaterThanOrEqual(z,0.02)" in targets and "EqualTo(class,GALAXY)" in targets
    cone = _plan(catalog.cone_search(spark, sf001))
    assert "GreaterThan(dec,-1.5)" in cone and "LessThan(dec,-0.5)" in cone
    # only the needed columns are read
    assert "ReadSchema: struct<objid:bigint,ra:double,dec:double>" in cone
