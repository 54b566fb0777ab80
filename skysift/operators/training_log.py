"""Training-control decisions replayed from a per-round log.

A run's rounds are few (at most a few hundred), so each run's log is
gathered into one sorted array and folded with `aggregate`; runs are
processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rounds(history: DataFrame) -> DataFrame:
    """One row per (run_id, round): the one logged last (resumed runs re-log rounds)."""
    latest = history.groupBy("run_id", "round").agg(F.max_by(
        F.struct("model", "loss", "accuracy", "val_loss", "val_accuracy", "logged_at"), "logged_at").alias("_r"))
    return latest.select("run_id", "round", "_r.*")


def _runs(history: DataFrame) -> DataFrame:
    rounds = latest_rounds(history)
    return rounds.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.array_sort(F.collect_list(F.struct("round", "val_loss"))).alias("_log"))


def _improves(v, threshold):
    return v.isNotNull() & ~F.isnan(v) & (v < threshold)


def early_stopping(history: DataFrame, patience_mlp: int = 10, patience_other: int = 15) -> DataFrame:
    """Stop round, best round and best validation loss per run.

    A round improves when its val_loss is strictly below the best so far;
    NaN never improves and a NULL val_loss round is skipped. The run
    stops when `patience` rounds pass without improvement.
    """
    runs = _runs(history)
    patience = F.when(F.col("model") == "MLP", F.lit(patience_mlp)).otherwise(F.lit(patience_other))
    init = F.struct(F.lit(float("inf")).alias("best"), F.lit(0).alias("wait"),
                    F.lit(None).cast("int").alias("best_round"), F.lit(None).cast("double").alias("best_val"),
                    F.lit(None).cast("int").alias("stop"))

    def step(acc, x):
        v = x["val_loss"]
        live = acc["stop"].isNull() & v.isNotNull()
        better = live & _improves(v, acc["best"])
        wait = F.when(better, F.lit(0)).when(live, acc["wait"] + 1).otherwise(acc["wait"])
        return F.struct(
            F.when(better, v).otherwise(acc["best"]).alias("best"),
            wait.alias("wait"),
            F.when(better, x["round"]).otherwise(acc["best_round"]).alias("best_round"),
            F.when(better, v).otherwise(acc["best_val"]).alias("best_val"),
            F.when(live & ~better & (wait >= patience), x["round"]).otherwise(acc["stop"]).alias("stop"))

    folded = runs.withColumn("_s", F.aggregate("_log", init, step)).withColumn(
        "_last", F.element_at("_log", -1)["round"])
    stop = F.coalesce(F.col("_s.stop"), F.col("_last"))
    return folded.select("run_id", "model", stop.cast("int").alias("stop_round"),
                         F.col("_s.best_round").cast("int").alias("best_round"),
                         F.col("_s.best_val").alias("best_val_loss"),
                         (stop < F.col("_last")).alias("stopped_early"))


def plateau_schedule(history: DataFrame, lr0: float = 1e-3, factor: float = 0.5, floor: float = 1e-7,
                     min_delta: float = 1e-4, patience_mlp: int = 5, patience_other: int = 7) -> DataFrame:
    """Step size in effect at each round under halve-on-plateau."""
    runs = _runs(history)
    patience = F.when(F.col("model") == "MLP", F.lit(patience_mlp)).otherwise(F.lit(patience_other))
    init = F.struct(F.lit(lr0).alias("lr"), F.lit(float("inf")).alias("best"), F.lit(0).alias("wait"),
                    F.array().cast("array<struct<round:int,lr:double>>").alias("out"))

    def step(acc, x):
        v = x["val_loss"]
        out = F.concat(acc["out"], F.array(F.struct(x["round"].cast("int").alias("round"), acc["lr"].alias("lr"))))
        known = v.isNotNull()
        better = known & _improves(v, acc["best"] - min_delta)
        wait = F.when(better, F.lit(0)).when(known, acc["wait"] + 1).otherwise(acc["wait"])
        cut = known & (wait >= patience) & (acc["lr"] > floor)
        return F.struct(
            F.when(cut, F.greatest(acc["lr"] * factor, F.lit(floor))).otherwise(acc["lr"]).alias("lr"),
            F.when(better, v).otherwise(acc["best"]).alias("best"),
            F.when(cut, F.lit(0)).otherwise(wait).alias("wait"),
            out.alias("out"))

    folded = runs.select("run_id", F.aggregate("_log", init, step)["out"].alias("_out"))
    return folded.select("run_id", F.explode("_out").alias("_o")).select(
        "run_id", F.col("_o.round").alias("round"), F.col("_o.lr").alias("lr"))
