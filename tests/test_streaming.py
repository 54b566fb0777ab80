"""Streaming jobs: the final table equals the batch job, also after a restart."""

from __future__ import annotations

import pytest

from skysift.session import new_output_path
from skysift.streaming import jobs


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_vote_labels_equal_batch_and_survive_restart(spark, sf01):
    from skysift.plans.catalog import label_votes
    state = new_output_path(spark, "test_stream_votes")
    first = _rows(jobs.run_vote_labels(spark, sf01, state), "dr7objid")
    again = _rows(jobs.run_vote_labels(spark, sf01, state), "dr7objid")
    assert first == again == _rows(label_votes(spark, sf01), "dr7objid")


def test_labelled_catalog_equals_batch(spark, sf01):
    from skysift.plans.catalog import build_labelled_catalog
    got = _rows(jobs.run_labelled_catalog(spark, sf01, new_output_path(spark, "t_cat")), "objid")
    want = _rows(build_labelled_catalog(spark, sf01).select("objid", "redshift", "gz2_objid", "morph_class"),
                 "objid")
    assert got == want


def test_training_monitor_equals_batch(spark, sf01):
    from skysift.plans.evaluation import early_stopping
    state = new_output_path(spark, "t_monitor")
    got = _rows(jobs.run_training_monitor(spark, sf01, state), "run_id")
    assert got == _rows(early_stopping(spark, sf01), "run_id")
    assert _rows(jobs.run_training_monitor(spark, sf01, state), "run_id") == got


@pytest.mark.parametrize("runner,batch", [("run_image_ingest", "read_image_files"), ("run_frame_ingest", "decode_frames")])
def test_file_ingest_equals_batch(spark, sf01, runner, batch):
    from skysift.plans import frames, images
    module = images if batch == "read_image_files" else frames
    got = getattr(jobs, runner)(spark, sf01, new_output_path(spark, "t_ingest"))
    want = getattr(module, batch)(spark, sf01)
    assert sorted(r["path"] for r in got.collect()) == sorted(r["path"] for r in want.collect())
    assert {(r["path"], r["status"]) for r in got.collect()} == {(r["path"], r["status"]) for r in want.collect()}


def test_votes_arriving_in_two_phases_and_many_files(spark, sf01, tmp_path):
    """Votes land in several files over two runs with a restart between them."""
    from pyspark.sql import functions as F
    from skysift.plans.catalog import build_labelled_catalog, label_votes
    folder = str(tmp_path / "tables")
    for name in ("photo_obj", "spec_obj"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    votes = spark.read.parquet(f"{sf01}/zoo_votes.parquet").withColumn("_part", F.pmod(F.xxhash64("dr7objid"), F.lit(6)))
    target = f"{folder}/zoo_votes.parquet"

    def land(parts):
        for p in parts:
            votes.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(target)

    state = new_output_path(spark, "t_two_phase")
    land([5, 1, 3])
    jobs.run_labelled_catalog(spark, folder, state, max_files_per_trigger=1).collect()
    jobs.run_vote_labels(spark, folder, state + "-labels", max_files_per_trigger=1).collect()
    land([0, 4, 2])
    cat = _rows(jobs.run_labelled_catalog(spark, folder, state, max_files_per_trigger=1), "objid")
    labels = _rows(jobs.run_vote_labels(spark, folder, state + "-labels", max_files_per_trigger=2), "dr7objid")
    want = _rows(build_labelled_catalog(spark, sf01).select("objid", "redshift", "gz2_objid", "morph_class"), "objid")
    assert cat == want
    assert labels == _rows(label_votes(spark, sf01), "dr7objid")


def test_training_logs_arriving_out_of_order(spark, sf01, tmp_path):
    """Log rows of every run arrive spread over files, later rounds first."""
    from pyspark.sql import functions as F
    from skysift.plans.evaluation import early_stopping
    folder = str(tmp_path / "tables")
    logs = spark.read.parquet(f"{sf01}/train_history.parquet")
    target = f"{folder}/train_history.parquet"
    # descending round bands: the latest rounds land first
    bands = logs.withColumn("_band", F.floor(F.col("round") / 20))
    top = bands.agg(F.max("_band")).first()[0]
    state = new_output_path(spark, "t_monitor_order")
    for k, band in enumerate(range(top, -1, -1)):
        bands.where(F.col("_band") == band).drop("_band").coalesce(1).write.mode("append").parquet(target)
        if k == 1:
            jobs.run_training_monitor(spark, folder, state, max_files_per_trigger=1).collect()
    got = _rows(jobs.run_training_monitor(spark, folder, state, max_files_per_trigger=1), "run_id")
    assert got == _rows(early_stopping(spark, sf01), "run_id")


def test_a_broken_file_listed_whole_later_has_one_row(spark, tmp_path):
    import numpy as np
    from skysift.sources.npy import encode_npy
    good = encode_npy(np.ones((2, 2, 3), dtype=np.float32))
    folder, state = str(tmp_path / "tables"), new_output_path(spark, "t_image_repair")
    # made-up cutout files: the first is cut short, then listed again whole
    for content in (good[:20], good):
        spark.createDataFrame([("/img/7.npy", bytearray(content))], "path string, content binary").coalesce(1).write.mode(
            "append").parquet(f"{folder}/image_files.parquet")
        found = jobs.run_image_ingest(spark, folder, state).collect()
        assert [(r["path"], r["status"]) for r in found] == [("/img/7.npy", "ok" if content is good else "failed")]


def test_merged_versions_keep_the_latest_rows_also_after_a_stopped_merge(spark, monkeypatch):
    from skysift.streaming import upsert
    monkeypatch.setattr(upsert, "MERGE_EVERY", 3)
    table = upsert.UpsertTable(new_output_path(spark, "t_upsert"), ["k"])
    want = {}
    for batch in range(8):
        rows = {batch: batch, 0: batch * 10}
        want |= rows
        if batch == 6:
            # a merge that stopped before its entry was written leaves only an unlisted folder
            spark.createDataFrame([(0, -1, 5)], "k long, v long, batch int").write.parquet(f"{table.path}-merged/stopped")
        for _ in range(2 if batch in (3, 6) else 1):  # replayed after a restart
            table.write(spark.createDataFrame(list(rows.items()), "k long, v long"), batch)
        assert {r["k"]: r["v"] for r in table.current(spark).collect()} == want
    assert table._version(spark)[0] == 5
