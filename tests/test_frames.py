"""Frame decoding, matching and cutting against brute-force NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest


def _frames(spark, folder):
    from skysift.plans.frames import decode_frames
    return [r for r in decode_frames(spark, folder).collect()]


def _pixel(ra, dec, w):
    a, d = math.radians(ra), math.radians(dec)
    a0, d0 = math.radians(w["crval1"]), math.radians(w["crval2"])
    cos_c = math.sin(d0) * math.sin(d) + math.cos(d0) * math.cos(d) * math.cos(a - a0)
    xi = math.degrees(math.cos(d) * math.sin(a - a0) / cos_c)
    eta = math.degrees((math.cos(d0) * math.sin(d) - math.sin(d0) * math.cos(d) * math.cos(a - a0)) / cos_c)
    cd = np.array([[w["cd1_1"], w["cd1_2"]], [w["cd2_1"], w["cd2_2"]]])
    dx, dy = np.linalg.solve(cd, [xi, eta])
    return w["crpix1"] + dx, w["crpix2"] + dy, cos_c


def test_decode_frames_statuses_and_pixels(spark, sf01):
    from skysift.sources.tables import read_table
    files = {r["path"]: r["content"] for r in read_table(spark, sf01, "frame_files").collect()}
    rows = _frames(spark, sf01)
    assert len(rows) == len(files)
    for r in rows:
        if r["status"] == "ok":
            content = files[r["path"]]
            n = r["width"] * r["height"]
            end_card = next(k for k in range(0, len(content), 80) if content[k:k + 8] == b"END     ")
            start = -(-(end_card + 80) // 2880) * 2880
            expected = np.frombuffer(content[start:start + n * 4], ">f4").astype(np.float32)
            got = np.asarray(r["pixels"], dtype=np.float32)
            assert got.tobytes() == expected.tobytes()
        else:
            assert r["band"] is None and r["pixels"] is None
    assert any(r["status"] == "failed" for r in rows) and any(r["status"] == "ok" for r in rows)


def test_match_frames_matches_brute_force(spark, sf01):
    from skysift.plans.frames import match_frames
    from skysift.sources.tables import read_table
    frames = [r for r in _frames(spark, sf01) if r["status"] == "ok"]
    photo = read_table(spark, sf01, "photo_obj").select("objid", "ra", "dec").collect()
    want = {}
    for o in photo:
        for f in frames:
            x, y, cc = _pixel(o["ra"], o["dec"], f["wcs"].asDict())
            if cc <= 0 or not (0.5 <= x <= f["width"] + 0.5 and 0.5 <= y <= f["height"] + 0.5):
                continue
            d2 = (x - (f["width"] + 1) / 2) ** 2 + (y - (f["height"] + 1) / 2) ** 2
            key = (o["objid"], f["band"])
            if key not in want or (d2, f["path"]) < want[key][0]:
                want[key] = ((d2, f["path"]), x, y)
    got = {(r["objid"], r["band"]): r for r in match_frames(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, (key, x, y) in want.items():
        assert got[k]["path"] == key[1]
        assert got[k]["x"] == pytest.approx(x, abs=1e-6) and got[k]["y"] == pytest.approx(y, abs=1e-6)


def test_extract_cutouts_match_numpy_windows(spark, sf01):
    from skysift.plans.frames import extract_cutouts, match_frames
    frames = {r["path"]: r for r in _frames(spark, sf01) if r["status"] == "ok"}
    matches = {}
    for r in match_frames(spark, sf01).collect():
        matches.setdefault(r["objid"], {})[r["band"]] = r
    cut = {r["objid"]: r["image"] for r in extract_cutouts(spark, sf01).collect()}
    full = {o for o, m in matches.items() if all(b in m for b in "gri")}
    assert set(cut) == full
    for objid in list(full)[:20]:
        chans = []
        for b in "gri":
            m = matches[objid][b]
            f = frames[m["path"]]
            img = np.asarray(f["pixels"], np.float32).reshape(f["height"], f["width"])
            c0, r0 = math.ceil(m["x"] - 1 - 32), math.ceil(m["y"] - 1 - 32)
            win = np.zeros((64, 64), np.float32)
            for rr in range(64):
                for cc in range(64):
                    yy, xx = r0 + rr, c0 + cc
                    if 0 <= yy < f["height"] and 0 <= xx < f["width"]:
                        win[rr, cc] = img[yy, xx]
            chans.append(win)
        expected = np.stack(chans, -1).ravel()
        assert np.array_equal(np.asarray(cut[objid]["data"], np.float32), expected, equal_nan=True)


def _fits(cards: dict, data: bytes) -> bytes:
    # made-up header cards for a test frame
    lines = [f"{k:<8}= {v:>20}".ljust(80) for k, v in cards.items()] + ["END".ljust(80)]
    head = "".join(lines).encode("ascii")
    head += b" " * (-len(head) % 2880)
    return head + data + b"\0" * (-len(data) % 2880)


GOOD = {"SIMPLE": "T", "BITPIX": "-32", "NAXIS": "2", "NAXIS1": "3", "NAXIS2": "2", "CTYPE1": "'RA---TAN'",
        "CTYPE2": "'DEC--TAN'", "CRPIX1": "2.0", "CRPIX2": "1.5", "CRVAL1": "10.0", "CRVAL2": "-5.0",
        "CD1_1": "-0.0001", "CD1_2": "0.0", "CD2_1": "0.0", "CD2_2": "0.0001", "FILTER": "' r '", "RUN": "1777",
        "CAMCOL": "3", "FIELD": "42"}


def test_decode_frame_rules():
    from skysift.sources.fits import decode_frame
    pixels = np.arange(6, dtype=">f4").tobytes()
    ok = decode_frame(_fits(GOOD, pixels))
    assert ok["band"] == "r" and (ok["run"], ok["camcol"], ok["field"]) == (1777, 3, 42)
    assert (ok["width"], ok["height"]) == (3, 2) and ok["wcs"]["crval2"] == -5.0
    assert np.array_equal(ok["pixels"], np.arange(6, dtype=np.float32))
    assert decode_frame(_fits({**GOOD, "NAXIS": "0"}, pixels)) is None
    assert decode_frame(_fits({**GOOD, "BITPIX": "16"}, pixels)) is None
    assert decode_frame(_fits({**GOOD, "CTYPE1": "'RA---SIN'"}, pixels)) is None
    assert decode_frame(_fits(GOOD, pixels)[:2880 + 8]) is None
    assert decode_frame(b"<html><body>503 Service Unavailable</body></html>\n") is None


def test_fetch_retries_only_transient_errors():
    from skysift.sources.fetch import NotFound, fetch_one
    waits, calls = [], []

    def flaky(address, timeout):
        calls.append(address)
        if address == "gone":
            raise NotFound(address)
        if len(calls) < 3:
            raise TimeoutError("slow")
        return b"data"

    assert fetch_one("x", flaky, 3, (5.0, 10.0), 60.0, sleep=waits.append) == ("ok", 3, b"data", None)
    assert waits == [5.0, 10.0]
    waits.clear()
    status, used, content, err = fetch_one("gone", flaky, 3, (5.0, 10.0), 60.0, sleep=waits.append)
    assert (status, used, content) == ("missing", 1, None) and waits == []

    def broken(address, timeout):
        raise ConnectionError("down")

    status, used, _, err = fetch_one("y", broken, 3, (5.0, 10.0), 60.0, sleep=waits.append)
    assert (status, used) == ("failed", 3) and "ConnectionError" in err and waits == [5.0, 10.0]


def test_one_absurd_header_leaves_other_matches_alone(spark):
    from skysift.operators.frames import match_frames
    from skysift.schema import WCS_TYPE

    def frame(path, ra, scale):
        return path, "r", 100, 100, (50.5, 50.5, ra, 0.0, -scale, 0.0, 0.0, scale)

    # made-up frames: two of usual size, one that claims a degree per pixel and one without any scale
    frames = spark.createDataFrame([frame("a", 10.0, 1e-4), frame("b", 20.0, 1e-4), frame("c", 200.0, 1.0),
                                    frame("d", 10.0, 0.0)],
                                   f"path string, band string, width int, height int, wcs {WCS_TYPE.simpleString()}")
    objects = spark.createDataFrame([(1, 10.001, 0.001), (2, 20.0, -0.002), (3, 15.0, 0.0), (4, 201.0, 1.0)],
                                    "objid long, ra double, dec double")
    assert {r["objid"]: r["path"] for r in match_frames(objects, frames).collect()} == {1: "a", 2: "b", 4: "c"}


def test_a_second_cutout_run_cuts_nothing(spark, sf01, monkeypatch):
    from skysift.plans import frames
    from skysift.session import new_output_path
    store = new_output_path(spark, "test_cutouts")
    first = frames.fetch_cutouts(spark, sf01, store).collect()
    cut = {r["objid"]: r["image"] for r in frames.extract_cutouts(spark, sf01).collect()}
    assert any(r["status"] == "ok" for r in first)
    assert all(r["image"] == cut.get(r["objid"]) and (r["status"] == "ok") == (r["objid"] in cut) for r in first)
    asked, real = [], frames.cutouts_for
    monkeypatch.setattr(frames, "cutouts_for", lambda s, f, objects: asked.append(objects) or real(s, f, objects))
    again = frames.fetch_cutouts(spark, sf01, store).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))
    assert {r["objid"] for r in asked[0].collect()} == {r["objid"] for r in first if r["status"] != "ok"}


def test_addresses_are_fetched_by_many_tasks(spark):
    from skysift.sources.fetch import fetch
    addresses = spark.range(200).selectExpr("concat('made-up-', id) AS address")
    tasks = fetch(addresses, opener=lambda address, timeout: b"x", parallelism=8).selectExpr(
        "spark_partition_id() AS p").distinct().count()
    assert tasks == 8
