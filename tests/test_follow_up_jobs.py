"""Jobs that pick up where the catalog, the models and the image stores leave off."""

from __future__ import annotations

import csv
import glob
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skysift.plans import catalog, evaluation, frames, models
from tests.compare import assert_same


def _csv(path, columns, rows, quoting=csv.QUOTE_MINIMAL):
    with open(path, "w", newline="") as out:
        writer = csv.writer(out, quoting=quoting)
        writer.writerow(columns)
        writer.writerows([row[c] for c in columns] for row in rows)


def test_a_catalog_of_ones_own_is_labelled_whatever_the_column_order(spark, tmp_path):
    from skysift.schema import CATALOG_COLUMNS, DISK, SMOOTH, SPIRAL
    from skysift.sources.votes import VOTE_COLUMNS
    # made-up galaxies and votes
    objects = [{**{c: f"{i}.5" for c in CATALOG_COLUMNS}, "objid": str(1237650000000000001 + i), "ra": str(10 + i), "dec": "5.0",
                "note": "a, \"b\""} for i in range(6)]
    objects[4]["ra"] = ""
    votes = [{**{c: "0.0" for c in VOTE_COLUMNS}, "dr7objid": str(587720000000000001 + i), "ra": str(10 + i + 0.5 / 3600), "dec": "5.0",
              SMOOTH: "0.9", "total_votes": "40", "more": "x"} for i in range(5)]
    votes[1] |= {SMOOTH: "0.1", DISK: "0.9", SPIRAL: "0.9"}
    votes[2] |= {SMOOTH: "0.5"}
    mine = tmp_path / "mine"
    mine.mkdir()
    _csv(mine / "a.csv", ["note", *CATALOG_COLUMNS[::-1]], objects[:3] + objects[:1])
    _csv(mine / "b.csv", [*CATALOG_COLUMNS[5:], *CATALOG_COLUMNS[:5]], objects[3:], csv.QUOTE_ALL)
    _csv(tmp_path / "votes.csv", ["more", *VOTE_COLUMNS[::-1]], votes)
    found = catalog.label_catalog_files(spark, str(mine), str(tmp_path / "votes.csv")).collect()
    labels = sorted((r["objid"] - 1237650000000000001, r["gz2_objid"] - 587720000000000001, r["morph_class"]) for r in found)
    assert labels == [(0, 0, "Elliptical"), (0, 0, "Elliptical"), (1, 1, "Spiral"), (3, 3, "Elliptical")]
    assert all(r["u"] == r["objid"] - 1237650000000000001 + 0.5 and r["dec"] == 5.0 for r in found)
    _csv(mine / "c.csv", [c for c in CATALOG_COLUMNS if c != "petroR90_r"], objects)
    with pytest.raises(ValueError, match=r"c\.csv lacks columns \['petroR90_r'\]"):
        catalog.label_catalog_files(spark, str(mine), str(tmp_path / "votes.csv"))
    with pytest.raises(Exception, match="nothing_here"):
        catalog.label_catalog_files(spark, str(tmp_path / "nothing_here"), str(tmp_path / "votes.csv"))


def test_matches_by_position_and_by_id_are_reconciled(spark, sf01):
    found = catalog.reconcile_vote_matches(spark, sf01)
    assert_same(found, catalog.RECONCILE_VOTE_MATCHES_SQL, sf01, rel=1e-6, abs_tol=1e-6)
    assert {r["status"] for r in found.select("status").distinct().collect()} == {"agree", "conflict", "position_only", "id_only"}


def test_models_are_compared_on_shared_objects(spark, sf01, tmp_path):
    assert_same(evaluation.shared_test_comparison(spark, sf01), evaluation.SHARED_TEST_COMPARISON_SQL, sf01)
    sure = [0.8, 0.1, 0.1]  # made-up scores
    rows = [("Other", 1, "Elliptical", sure), ("MLP", 2, "Elliptical", sure), ("Hybrid", 2, "Spiral", sure), ("MLP", 2, "Elliptical", sure)]
    schema = "model string, objid long, y_true string, probability array<double>"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "predictions.parquet"))
    found = [tuple(r) for r in evaluation.shared_test_comparison(spark, str(tmp_path)).collect()]
    assert sorted(found) == [("Hybrid", "Other", 0, 0, 0, 0, 0, None, None), ("MLP", "Hybrid", 1, 0, 1, 0, 0, 1.0, 0.0),
                             ("MLP", "Other", 0, 0, 0, 0, 0, None, None)]
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "predictions.parquet"))
    assert evaluation.shared_test_comparison(spark, str(tmp_path / "none")).count() == 0


def test_the_metrics_report_is_one_ordered_file(spark, sf01):
    report = evaluation.metrics_report(spark, sf01)
    files = [f.removeprefix("file://") for f in report.inputFiles()]
    assert len(files) == 1 and len(glob.glob(os.path.join(os.path.dirname(files[0]), "*.csv"))) == 1
    lines = list(csv.DictReader(open(files[0])))
    assert [line["model"] for line in lines] == ["MLP", "CNN", "Hybrid"]
    summary = {r["model"]: r for r in evaluation.summary_metrics(spark, sf01).collect()}
    classes = {(r["model"], r["class"].lower()): r for r in evaluation.completeness_reliability(spark, sf01).collect()}
    for line in lines:
        assert all(re.fullmatch(r"[01]\.\d{3}", value) for name, value in line.items() if name != "model")
        assert abs(float(line["f1_macro"]) - summary[line["model"]]["macro_f1"]) <= 0.000501
        for name in ("elliptical", "irregular", "spiral"):
            assert abs(float(line[f"compl_{name}"]) - classes[line["model"], name]["completeness"]) <= 0.000501
            assert abs(float(line[f"reliab_{name}"]) - classes[line["model"], name]["reliability"]) <= 0.000501


def test_no_frame_is_wanted_once_all_listed_ones_are_there(spark, sf01, tmp_path):
    wanted = frames.frames_to_fetch(spark, sf01).collect()
    per_field = {}
    for row in wanted:
        per_field.setdefault((row["run"], row["camcol"], row["field"]), set()).add(row["n_objects"])
    assert wanted and all(len(counts) == 1 for counts in per_field.values())
    files = spark.read.parquet(f"{sf01}/frame_files.parquet")
    sample = next(bytes(r["content"]) for r in files.orderBy("path").collect() if b"BITPIX  =                  -32" in r["content"][:2880])

    def frame(row):  # a made-up frame: another file's pixels under the wanted field's name
        head = sample[:2880].decode()
        for key, value in (("RUN", row["run"]), ("CAMCOL", row["camcol"]), ("FIELD", row["field"]), ("FILTER", f"'{row['band']}'")):
            head = re.sub(f"{key:8}=.{{70}}", f"{key:8}= {value!s:69}", head)
        return head.encode() + sample[2880:]

    for name in os.listdir(sf01):
        if name != "frame_files.parquet":
            os.symlink(os.path.join(sf01, name), tmp_path / name)
    more = [(f"/new/{i}.fits", bytearray(frame(row))) for i, row in enumerate(wanted)]
    broken = [(f"/broken/{i}.fits", content[:3000]) for i, (_, content) in enumerate(more)]
    known = files.select("path", "content")
    copies = known.withColumn("path", F.concat(F.lit("/again"), "path"))
    schema = "path string, content binary"
    known.union(copies).union(spark.createDataFrame(broken, schema)).write.parquet(str(tmp_path / "frame_files.parquet"))
    assert sorted(frames.frames_to_fetch(spark, str(tmp_path)).collect()) == sorted(wanted)
    spark.createDataFrame(more, schema).write.mode("append").parquet(str(tmp_path / "frame_files.parquet"))
    assert frames.frames_to_fetch(spark, str(tmp_path)).count() == 0


def test_unlabelled_targets_are_classified_by_the_stored_model(spark, sf01, monkeypatch):
    path = models.train_tabular(spark, sf01)["path"]
    monkeypatch.setattr(models, "train_tabular", lambda *_: pytest.fail("a model is stored"))
    found = models.classify_unlabelled_targets(spark, sf01).collect()
    assert sorted(found, key=str) == sorted(models.classify_unlabelled_targets(spark, sf01, path).collect(), key=str)
    targets = [r["objid"] for r in catalog.survey_targets(spark, sf01).collect()]
    labelled = {r["objid"] for r in catalog.build_labelled_catalog(spark, sf01).collect()}
    assert sorted(r["objid"] for r in found) == sorted(i for i in targets if i not in labelled)
    assert any(r["y_pred"] is None for r in found)
    for row in found:
        assert (row["y_pred"] is None) == (row["probability"] is None)
        if row["y_pred"]:
            assert row["y_pred"] == ["Elliptical", "Irregular", "Spiral"][int(np.argmax(row["probability"]))]


def test_every_galaxy_that_misled_the_image_model_is_explained(spark, sf001, monkeypatch):
    from skysift.operators.explain import bilinear_weights
    from skysift.sources.npy import read_image_files
    from skysift.sources.tables import read_table
    models.train_image(spark, sf001)
    monkeypatch.setattr(models, "train_image", lambda *_: pytest.fail("a model is stored"))
    found = {r["objid"]: r for r in models.gradcam_image_maps(spark, sf001).collect()}
    again = {r["objid"]: r for r in models.gradcam_image_maps(spark, sf001).collect()}
    readable = {r["objid"] for name in ("image_files", "cutout_archive") for r in read_image_files(
        read_table(spark, sf001, name)).where("status = 'ok' and image.channels = 3").select("objid").collect()}
    wrong = {r["objid"]: r for r in evaluation.misclassified_rows(spark, sf001).where("model = 'CNN'").collect()}
    assert found == again and set(found) == set(wrong) & readable
    weights = bilinear_weights(8, 64)
    for objid, row in found.items():
        assert (row["y_true"], row["explained_class"]) == (wrong[objid]["y_true"], wrong[objid]["y_pred"])
        small = np.array(row["map"]).reshape(8, 8)
        assert 0 <= small.min() and small.max() <= 1
        assert np.allclose(weights @ small @ weights.T, np.array(row["heatmap"]).reshape(64, 64), atol=1e-5)


def test_deviating_features_keep_sentinels_and_rank_ties_in_order(spark):
    from skysift.operators.explain import top_deviations
    df = spark.createDataFrame([(1, [3.0, -9999.0, None, 1.0, -1.0])], "objid long, features array<double>")
    found = top_deviations(df, ["u", "z", "g", "r", "i"], [1.0, 1.0, 0.0, 0.0, 0.0], [2.0, 100.0, 1.0, 1.0, 1.0], 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, "z", -100.0, -9999.0, 1.0, 100.0), (1, 2, "u", 1.0, 3.0, 1.0, 2.0),
                                        (1, 3, "r", 1.0, 1.0, 0.0, 1.0)]


def test_a_crowded_frame_is_cut_in_parts(spark, sf01, monkeypatch):
    whole = {r["objid"]: r["image"] for r in frames.extract_cutouts(spark, sf01).collect()}
    monkeypatch.setattr(frames, "TARGETS", 5)
    assert {r["objid"]: r["image"] for r in frames.extract_cutouts(spark, sf01).collect()} == whole
