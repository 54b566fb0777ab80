"""Image decoding and normalisation against direct NumPy computations."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F


def _npy(arr) -> bytes:
    buf = io.BytesIO()
    np.save(buf, arr, allow_pickle=True)
    return buf.getvalue()


def test_decode_npy_rules():
    from skysift.sources.npy import decode_npy
    good = np.arange(2 * 3 * 3, dtype=np.float32).reshape(2, 3, 3)
    assert np.array_equal(decode_npy(_npy(good)), good)
    assert np.array_equal(decode_npy(_npy(good.astype(np.float64))), good)
    assert decode_npy(_npy(np.zeros((4, 4), np.float32))) is None
    assert decode_npy(_npy(np.array([object()], dtype=object))) is None
    assert decode_npy(_npy(good)[:-8]) is None
    assert decode_npy(b"cutouts 64x64 g,r,i\n") is None
    assert decode_npy(_npy(np.asfortranarray(np.zeros((2, 2, 2), np.float32)))) is None


def test_read_image_files_matches_numpy(spark, sf01):
    from skysift.plans.images import read_image_files
    from skysift.sources.tables import read_table
    files = {r["path"]: r["content"] for r in read_table(spark, sf01, "image_files").collect()}
    for r in read_image_files(spark, sf01).collect():
        content = files[r["path"]]
        try:
            arr = np.load(io.BytesIO(content), allow_pickle=False)
            ok = arr.ndim == 3 and arr.dtype in (np.float32, np.float64) and not np.isfortran(arr)
        except Exception:
            ok = False
        assert (r["status"] == "ok") == ok, r["path"]
        if ok:
            img = r["image"]
            assert (img["height"], img["width"], img["channels"]) == arr.shape
            assert np.array_equal(np.asarray(img["data"], np.float32), arr.astype(np.float32).ravel(), equal_nan=True)


def test_percentile_clip_matches_numpy(spark, sf01):
    from skysift.plans.images import percentile_clip, read_image_files
    raw = {r["path"]: r["image"] for r in read_image_files(spark, sf01).where("status = 'ok'").collect()}
    for r in percentile_clip(spark, sf01).collect():
        src = raw[r["path"]]
        a = np.asarray(src["data"], np.float64).reshape(src["height"], src["width"], src["channels"])
        for c in range(a.shape[2]):
            ch = a[:, :, c]
            if np.isnan(ch).any():
                assert np.isnan(r["p1"][c])
                continue
            lo, hi = np.percentile(ch, [1, 99])
            assert r["p1"][c] == pytest.approx(lo) and r["p99"][c] == pytest.approx(hi)


def test_image_stats_bounds(spark, sf01):
    from skysift.plans.images import image_stats
    rows = image_stats(spark, sf01).collect()
    assert sum(1 for r in rows if r["path"] is None) == 1
    assert all(r["pmin"] >= 0 and r["pmax"] <= 1 for r in rows)


def test_write_image_files_round_trip_and_keeps_existing(spark, tmp_path):
    from skysift.sources.npy import write_image_files, encode_npy, decode_npy
    from skysift.schema import IMAGE_TYPE
    arr = np.arange(2 * 2 * 3, dtype=np.float32).reshape(2, 2, 3)
    assert np.array_equal(decode_npy(encode_npy(arr)), arr)
    assert np.array_equal(np.load(__import__("io").BytesIO(encode_npy(arr))), arr)
    img = (2, 2, 3, arr.ravel().tolist())
    df = spark.createDataFrame([(7, img), (8, img)], f"objid long, image {IMAGE_TYPE.simpleString()}")
    (tmp_path / "8.npy").write_bytes(b"kept")
    got = {r["objid"]: r["status"] for r in write_image_files(df, str(tmp_path)).collect()}
    assert got == {7: "written", 8: "kept"}
    assert (tmp_path / "8.npy").read_bytes() == b"kept"
    assert np.array_equal(np.load(tmp_path / "7.npy"), arr)


def test_feature_and_image_stores_round_trip(spark, sf01, tmp_path):
    from skysift.plans.cleaning import build_feature_table
    from skysift.plans.images import preprocessed_images
    from skysift.sources.stores import load_features, load_images, save_features, save_images
    ft = build_feature_table(spark, sf01)
    scaler = ([0.5] * 15, [2.0] * 15)
    save_features(spark, ft, str(tmp_path / "f"), scaler)
    back, sc = load_features(spark, str(tmp_path / "f"))
    key = lambda r: (r["objid"], tuple(r["features"]))
    assert sorted(map(key, back.collect())) == sorted(map(key, ft.collect())) and sc == scaler
    save_features(spark, ft, str(tmp_path / "g"))
    assert load_features(spark, str(tmp_path / "g"))[1] is None
    imgs = preprocessed_images(spark, sf01).select("objid", "image")
    save_images(imgs, str(tmp_path / "i"))
    rows = lambda df: sorted((r["objid"], tuple(r["image"]["data"])) for r in df.collect())
    assert rows(load_images(spark, str(tmp_path / "i"))) == rows(imgs)


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_python_gets_few_images_at_a_time(spark):
    from skysift.sources.npy import BATCH_BYTES, in_small_batches
    spark.conf.set(BATCH_SETTING, "64m")
    content = _npy(np.zeros((64, 64, 3), np.float32))
    files = spark.range(0, 200, 1, 1).select(F.lit(content).alias("content"))

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows])], names=["n"])

    found = [r["n"] for r in in_small_batches(files).mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 200 and max(found) <= 1 + BATCH_BYTES // len(content)


@pytest.mark.parametrize("query", ["rgb_composite", "attach_images", "image_stats", "read_image_files"])
def test_image_queries_ask_for_small_batches(spark, sf001, query):
    from skysift.plans import images
    spark.conf.set(BATCH_SETTING, "64m")
    getattr(images, query)(spark, sf001)
    assert spark.conf.get(BATCH_SETTING) == "2000000"
