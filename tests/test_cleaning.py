"""Cleaning jobs against their reference SQL, and hand-made token cases."""

from __future__ import annotations

import pytest

from skysift.plans import cleaning as cj
from tests.compare import assert_same

CASES = [
    ("parse_catalog_tokens", cj.PARSE_CATALOG_TOKENS_SQL),
    ("repair_decimal_values", cj.REPAIR_DECIMAL_VALUES_SQL),
    ("repair_decimal_tokens", cj.REPAIR_DECIMAL_TOKENS_SQL),
    ("precision_profile", cj.PRECISION_PROFILE_SQL),
    ("precision_filter", cj.PRECISION_FILTER_SQL),
    ("sentinel_range_filter", cj.SENTINEL_RANGE_FILTER_SQL),
    ("clean_catalog", cj.CLEAN_CATALOG_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(cj, name)(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, name, sql):
    from tests.conftest import data_root
    import os
    odd = os.path.join(data_root(), "odd")
    assert_same(getattr(cj, name)(spark, odd), sql, odd)


def test_decimal_places(spark):
    from pyspark.sql import functions as F
    from skysift.functions.values import decimal_places
    tokens = ["1.2300", "1.25e-05", "1e-05", "16106", None, "nan", " 2.5 ", "16106.0"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    assert [r[0] for r in df.select(decimal_places(F.col("t"))).collect()] == [4, 2, 0, 0, 0, 0, 1, 1]


def test_repairs_by_value_and_token(spark):
    from skysift.operators import cleaning as cl
    from skysift.sources.catalog import parse_catalog_tokens
    from skysift.schema import CATALOG_COLUMNS
    # made-up catalog rows exercising each repair rule
    base = {c: "1.0" for c in CATALOG_COLUMNS}
    rows = []
    for oid, col, tok in [("1", "u", "16106"), ("2", "u", "16106.0"), ("3", "u", "99999"),
                          ("4", "petroRad_r", "150"), ("5", "petroRad_r", "150000")]:
        r = dict(base, objid=oid)
        r[col] = tok
        rows.append(tuple(r[c] for c in CATALOG_COLUMNS))
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CATALOG_COLUMNS))
    parsed = parse_catalog_tokens(text)
    by_value = {(r["objid"], r["column"]): r["new_value"] for r in cl.repair_values_changes(parsed).collect()}
    by_token = {(r["objid"], r["column"]): r["new_value"] for r in cl.repair_tokens_changes(parsed).collect()}
    assert by_value == {(1, "u"): pytest.approx(16.106), (2, "u"): pytest.approx(16.106),
                        (5, "petroRad_r"): pytest.approx(150.0)}
    assert by_token[(1, "u")] == pytest.approx(16.106) and (2, "u") not in by_token
    assert by_token[(4, "petroRad_r")] == pytest.approx(0.15) and (3, "u") not in by_token
    both = {r["objid"]: r["petroRad_r"] for r in cl.repaired(parsed).collect()}
    assert both[5] == pytest.approx(0.15) and both[4] == pytest.approx(0.15)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stage_audit_matches_reference_sql(spark, scale):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), scale)
    assert_same(cj.stage_audit(spark, folder), cj.STAGE_AUDIT_SQL, folder)
