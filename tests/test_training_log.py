"""Early stopping and the plateau schedule against a plain Python replay of the log."""

from __future__ import annotations

import math
import os

import pytest

from skysift.plans import evaluation as ev
from skysift.sources.tables import read_table


def _latest(rows):
    best = {}
    for r in rows:
        key = (r["run_id"], r["round"])
        if key not in best or r["logged_at"] > best[key]["logged_at"]:
            best[key] = r
    runs = {}
    for (run, _), r in best.items():
        runs.setdefault(run, []).append(r)
    return {k: sorted(v, key=lambda r: r["round"]) for k, v in runs.items()}


def _stop(rounds):
    patience = 10 if rounds[0]["model"] == "MLP" else 15
    best, wait, best_round, best_val, stop = math.inf, 0, None, None, None
    for r in rounds:
        v = r["val_loss"]
        if v is None:
            continue
        if not math.isnan(v) and v < best:
            best, wait, best_round, best_val = v, 0, r["round"], v
        else:
            wait += 1
            if wait >= patience:
                stop = r["round"]
                break
    last = rounds[-1]["round"]
    stop = stop if stop is not None else last
    return stop, best_round, best_val, stop < last


def _schedule(rounds):
    patience = 5 if rounds[0]["model"] == "MLP" else 7
    lr, best, wait, out = 1e-3, math.inf, 0, {}
    for r in rounds:
        out[r["round"]] = lr
        v = r["val_loss"]
        if v is None:
            continue
        if not math.isnan(v) and v < best - 1e-4:
            best, wait = v, 0
        else:
            wait += 1
        if wait >= patience and lr > 1e-7:
            lr, wait = max(lr * 0.5, 1e-7), 0
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_early_stopping_and_schedule_replay(spark, scale):
    from tests.conftest import data_root
    folder = os.path.join(data_root(), scale)
    runs = _latest(read_table(spark, folder, "train_history").collect())
    got = {r["run_id"]: r for r in ev.early_stopping(spark, folder).collect()}
    assert set(got) == set(runs)
    for run, rounds in runs.items():
        stop, best_round, best_val, early = _stop(rounds)
        g = got[run]
        assert (g["stop_round"], g["best_round"], g["stopped_early"]) == (stop, best_round, early)
        assert (g["best_val_loss"] is None) == (best_val is None)
        if best_val is not None:
            assert g["best_val_loss"] == pytest.approx(best_val)
    sched = {}
    for r in ev.plateau_schedule(spark, folder).collect():
        sched.setdefault(r["run_id"], {})[r["round"]] = r["lr"]
    for run, rounds in runs.items():
        want = _schedule(rounds)
        assert sched[run].keys() == want.keys()
        assert all(sched[run][k] == pytest.approx(v) for k, v in want.items())
