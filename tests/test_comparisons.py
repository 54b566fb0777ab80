"""Jobs that compare thresholds, classes, features and repeated detections."""

from __future__ import annotations

import math
import random

import pytest
from skysift.plans import catalog


def test_thresholds_agree_with_the_catalog(spark, sf01):
    rows = catalog.vote_threshold_sweep(spark, sf01).collect()
    assert len(rows) == 25
    totals = {t: sum(r["n"] for r in rows if r["threshold"] == t) for t in catalog.THRESHOLDS}
    assert len(set(totals.values())) == 1
    unsure = [r["n"] for r in sorted(rows, key=lambda r: r["threshold"]) if r["morph_class"] == "Uncertain"]
    assert unsure == sorted(unsure)
    kept = {r["morph_class"]: r["n"] for r in catalog.class_distribution(spark, sf01).collect()}
    assert kept == {r["morph_class"]: r["n"] for r in rows if r["threshold"] == 0.8 and r["n"] and r["morph_class"] != "Uncertain"}


def test_repeated_detections_follow_chains_across_the_seam_and_poles(spark, tmp_path):
    rng, step = random.Random(5), 0.9 / 3600  # made-up positions
    places = [(40.0, 10 + i * step) for i in range(30)] + [(0.0, 1.0), (360 - step, 1.0), (360.0, 1.0), (10.0, 90 - step / 3),
              (190.0, 90 - step / 3), (50.0, -20.0), (50.0, -20.0 + 1.2 / 3600), (math.nan, 1.0), (math.nan, 1.0), (math.inf, 1.0)]
    places += [(200 + rng.random() * 20 / 3600, 5 + rng.random() * 20 / 3600) for _ in range(150)] + [(50.0, -20.0)] * 40
    rng.shuffle(places)
    rows = [(1000 + i, *place) for i, place in enumerate(places)]
    spark.createDataFrame(rows, "objid long, ra double, dec double").write.parquet(f"{tmp_path}/photo_obj.parquet")

    def vector(ra, dec):
        a, d = math.radians(ra), math.radians(dec)
        return math.cos(d) * math.cos(a), math.cos(d) * math.sin(a), math.sin(d)

    galaxy = {i: i for i, _, _ in rows}
    at = {i: vector(ra, dec) for i, ra, dec in rows if math.isfinite(ra)}
    limit = 2 * math.sin(math.radians(1 / 3600) / 2)
    links = [(a, b) for a in at for b in at if a < b and math.dist(at[a], at[b]) <= limit]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(galaxy[a], galaxy[b])
            if galaxy[a] != least or galaxy[b] != least:
                galaxy[a] = galaxy[b] = least
                changed = True
    sizes = {g: list(galaxy.values()).count(g) for g in set(galaxy.values())}
    found = catalog.repeated_detections(spark, str(tmp_path)).collect()
    assert {(r["objid"], r["galaxy_id"], r["n_detections"]) for r in found} == {(i, g, sizes[g]) for i, g in galaxy.items()}
    assert len(found) == len(rows)
