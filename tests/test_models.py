"""SMOTE, the round-based trainer, stored models and Grad-CAM: laws and small cases."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F


def test_stored_model_scores_like_training(spark, sf01):
    from skysift.plans.models import score_with_model, train_tabular
    out = train_tabular(spark, sf01)
    preds = {r["objid"]: r["probability"] for r in out["predictions"].collect()}
    test_rows = spark.read.parquet(f"{out['path']}/test_rows")
    rescored = {r["objid"]: r["probability"] for r in score_with_model(spark, out["path"], test_rows).collect()}
    assert preds.keys() == rescored.keys()
    for k in preds:
        assert np.allclose(preds[k], rescored[k], atol=1e-6)
        assert abs(sum(preds[k]) - 1) < 1e-6
    history = out["history"].collect()
    assert [h["round"] for h in history] == list(range(1, len(history) + 1)) and len(history) <= 100


def test_stored_fusion_model_rescores_its_test_rows(spark, sf01):
    from skysift.plans.cleaning import build_feature_table
    from skysift.plans.images import align, preprocess_image_set
    from skysift.plans.models import score_with_model, train_fusion
    out = train_fusion(spark, sf01)
    preds = {r["objid"]: r["probability"] for r in out["predictions"].collect()}
    # raw aligned rows of the test objects: the stored scaler and filters do the rest
    raw = align(build_feature_table(spark, sf01), preprocess_image_set(spark, sf01)).join(
        out["test_rows"].select("objid"), "objid")
    again = {r["objid"]: r["probability"] for r in score_with_model(spark, out["path"], raw).collect()}
    assert preds.keys() == again.keys()
    for k in preds:
        assert np.allclose(preds[k], again[k], atol=1e-6)


def test_every_chosen_error_has_its_deviating_features(spark, sf01):
    from skysift.plans.evaluation import error_examples
    from skysift.plans.models import top_deviating_features
    found = {r["objid"]: r["n"] for r in top_deviating_features(spark, sf01).groupBy("objid").agg(
        F.count("*").alias("n")).collect()}
    assert set(found) == {r["objid"] for r in error_examples(spark, sf01).collect()}
    assert all(n == 8 for n in found.values())


def test_scoring_uses_the_stored_model(spark, sf01, monkeypatch):
    from skysift.plans import models
    path = models.train_tabular(spark, sf01)["path"]

    def no_training(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(models, "train_tabular", no_training)
    found = {(r["objid"], tuple(r["probability"])) for r in models.score_catalog(spark, sf01).collect()}
    assert found == {(r["objid"], tuple(r["probability"])) for r in models.score_catalog(spark, sf01, path).collect()}
