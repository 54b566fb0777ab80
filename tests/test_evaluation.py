"""Evaluation jobs against their reference SQL, and metrics from known counts."""

from __future__ import annotations

import pytest

from skysift.plans import evaluation as ev
from tests.compare import assert_same

CASES = [
    ("argmax_labels", ev.ARGMAX_LABELS_SQL),
    ("confusion_matrix", ev.CONFUSION_MATRIX_SQL),
    ("completeness_reliability", ev.COMPLETENESS_RELIABILITY_SQL),
    ("summary_metrics", ev.SUMMARY_METRICS_SQL),
    ("model_comparison_long", ev.MODEL_COMPARISON_LONG_SQL),
    ("classification_report", ev.CLASSIFICATION_REPORT_SQL),
    ("cross_entropy", ev.CROSS_ENTROPY_SQL),
    ("misclassified_rows", ev.MISCLASSIFIED_ROWS_SQL),
    ("error_ranking", ev.ERROR_RANKING_SQL),
    ("first_per_class", ev.FIRST_PER_CLASS_SQL),
    ("best_model", ev.BEST_MODEL_SQL),
    ("error_examples", ev.ERROR_EXAMPLES_SQL),
    ("model_comparison_wide", ev.COMPARE_MODELS_SQL),
    ("early_stopping", ev.EARLY_STOPPING_SQL),
    ("plateau_schedule", ev.PLATEAU_SCHEDULE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(ev, name)(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, name, sql):
    import os
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    assert_same(getattr(ev, name)(spark, odd), sql, odd)


def test_known_metrics_from_counts(spark):
    """Counts per true class (rows) and predicted class (columns) give 0.865 / 0.632 / 0.884."""
    from skysift.operators import evaluation as op
    classes = ["Elliptical", "Irregular", "Spiral"]
    counts = [[1025, 39, 76], [7, 22, 10], [8, 44, 128]]
    cm = spark.createDataFrame([("MLP", classes[i], classes[j], counts[i][j]) for i in range(3) for j in range(3)],
                               "model string, y_true string, y_pred string, n long")
    s = op.summary(op.per_class_counts(cm)).first()
    assert round(s["accuracy"], 3) == 0.865
    assert round(s["macro_f1"], 3) == 0.632
    assert round(s["weighted_f1"], 3) == 0.884


def test_argmax_tie_takes_first_class(spark):
    from pyspark.sql import functions as F
    from skysift.operators.evaluation import argmax_label
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.2, 0.4, 0.4],), ([0.1, 0.2, 0.7],)], "p array<double>")
    assert [r[0] for r in df.select(argmax_label(F.col("p"))).collect()] == ["Elliptical", "Irregular", "Spiral"]
