"""Streaming versions of the labelling, ingest and training-monitor jobs.

Each job reads an input table as a stream of newly listed files, keeps
its progress in a checkpoint folder and upserts results by key, so a
restart from saved progress neither loses nor repeats rows. The query
functions run the stream until the files present have been processed
and return the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.operators import training_log as tl
from skysift.operators.crossmatch import left_cells, pairs_within, right_cells
from skysift.operators.labels import morph_class
from skysift.plans.catalog import MATCH_RADIUS_ARCSEC, stored_targets
from skysift.schema import DISK, SMOOTH, SPIRAL, UNCERTAIN
from skysift.session import new_output_path
from skysift.sources.fits import decode_frames
from skysift.sources.npy import read_image_files
from skysift.sources.tables import read_table_stream
from skysift.streaming.upsert import UpsertTable, latest_rows


def _run(stream_df: DataFrame, checkpoint: str, handler, output_mode: str = "append",
         max_files_per_trigger: int | None = None) -> None:
    writer = (stream_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler).trigger(availableNow=True))
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _state(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir or new_output_path(spark, job)


# ---------------------------------------------------------------- vote labels

def run_vote_labels(spark: SparkSession, folder: str, state_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Label vote rows as they arrive; one current label per vote object."""
    base = _state(spark, "stream_vote_labels", state_dir)
    table = UpsertTable(f"{base}/labels", ["dr7objid"])
    votes = read_table_stream(spark, folder, "zoo_votes", max_files_per_trigger)
    labelled = votes.select("dr7objid", morph_class(F.col(SMOOTH), F.col(DISK), F.col(SPIRAL),
                                                    F.col("total_votes")).alias("morph_class"))
    _run(labelled, f"{base}/checkpoint", lambda df, bid: table.write(df, bid))
    return table.current(spark, "dr7objid long, morph_class string")


def stream_vote_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Current label per vote object after the vote stream has been read."""
    return run_vote_labels(spark, folder)


# ---------------------------------------------------------------- labelled catalog

def run_labelled_catalog(spark: SparkSession, folder: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each fixed survey target's nearest vote match current as votes stream in.

    The stream of votes meets the static targets in a cell join; a
    running minimum of (separation, vote id) per target, kept in the
    stream's state, replaces a match when a closer vote arrives. Changed
    matches are upserted; targets whose nearest vote is Uncertain leave
    the catalog.
    """
    base = _state(spark, "stream_labelled_catalog", state_dir)
    table = UpsertTable(f"{base}/matches", ["objid"])
    targets = stored_targets(spark, folder)
    positions = targets.select("objid", "ra", "dec").dropDuplicates(["objid"])
    lcells = left_cells(positions, ["objid"], ("ra", "dec"), MATCH_RADIUS_ARCSEC)
    votes = read_table_stream(spark, folder, "zoo_votes", max_files_per_trigger).select(
        "dr7objid", "ra", "dec", morph_class(F.col(SMOOTH), F.col(DISK), F.col(SPIRAL),
                                             F.col("total_votes")).alias("label"))
    rcells = right_cells(votes, "dr7objid", ("ra", "dec"), MATCH_RADIUS_ARCSEC, ["label"])
    pairs = pairs_within(lcells, rcells, ["objid"], MATCH_RADIUS_ARCSEC, ["label"])
    best = pairs.groupBy("objid").agg(F.min(F.struct("sep_arcsec", "_rkey", "label")).alias("_m")).select(
        "objid", F.col("_m._rkey").alias("gz2_objid"), F.col("_m.label").alias("morph_class"),
        F.col("_m.sep_arcsec").alias("sep_arcsec"))
    _run(best, f"{base}/checkpoint", lambda df, bid: table.write(df, bid), output_mode="update")
    current = table.current(spark, "objid long, gz2_objid long, morph_class string, sep_arcsec double")
    kept = current.where(F.col("morph_class") != UNCERTAIN)
    return targets.select("objid", "redshift").join(kept, "objid").select("objid", "redshift", "gz2_objid",
                                                                           "morph_class")


def stream_labelled_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled catalog kept current while vote rows stream in."""
    return run_labelled_catalog(spark, folder)


# ---------------------------------------------------------------- file ingest

def run_image_ingest(spark: SparkSession, folder: str, state_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode cutout files as they land; readable images and failures kept apart."""
    base = _state(spark, "stream_image_ingest", state_dir)
    store = UpsertTable(f"{base}/images", ["path"])
    failures = UpsertTable(f"{base}/failed", ["path"])
    files = read_table_stream(spark, folder, "image_files", max_files_per_trigger)
    decoded = read_image_files(files)

    def handle(df: DataFrame, bid: int) -> None:
        df = df.persist()
        store.write(df.where(F.col("status") == "ok"), bid)
        failures.write(df.where(F.col("status") != "ok"), bid)
        df.unpersist()

    _run(decoded, f"{base}/checkpoint", handle)
    good, bad = store.rows(spark), failures.rows(spark)
    if good is None or bad is None:
        return spark.createDataFrame([], decoded.schema)
    # A file may fail first and be whole later, or the reverse: its last listing counts, and 'ok' within one batch.
    return latest_rows(good.unionByName(bad), ["path"], ["batch", "status"]).drop("batch")


def stream_image_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The image store after the cutout-file stream has been read."""
    return run_image_ingest(spark, folder)


def run_frame_ingest(spark: SparkSession, folder: str, state_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode frame files as they arrive and upsert them by path."""
    base = _state(spark, "stream_frame_ingest", state_dir)
    table = UpsertTable(f"{base}/frames", ["path"])
    files = read_table_stream(spark, folder, "frame_files", max_files_per_trigger)
    decoded = decode_frames(files)
    _run(decoded, f"{base}/checkpoint", lambda df, bid: table.write(df, bid))
    return table.current(spark, decoded.schema)


def stream_frame_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The frame table after the frame-file stream has been read."""
    return run_frame_ingest(spark, folder)


# ---------------------------------------------------------------- training monitor

def run_training_monitor(spark: SparkSession, folder: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each run's early-stopping decision current as its log rows arrive.

    The stream keeps every run's rows so far in its state (a run logs at
    most a few hundred rounds); each micro-batch recomputes the decision
    of the runs it touched and upserts it by run_id.
    """
    base = _state(spark, "stream_training_monitor", state_dir)
    table = UpsertTable(f"{base}/decisions", ["run_id"])
    logs = read_table_stream(spark, folder, "train_history", max_files_per_trigger)
    per_run = logs.groupBy("run_id").agg(F.collect_list(F.struct(
        "model", "round", "loss", "accuracy", "val_loss", "val_accuracy", "logged_at")).alias("rows"))

    def handle(df: DataFrame, bid: int) -> None:
        rows = df.select("run_id", F.explode("rows").alias("_r")).select("run_id", "_r.*")
        table.write(tl.early_stopping(rows), bid)

    _run(per_run, f"{base}/checkpoint", handle, output_mode="update")
    return table.current(spark, "run_id long, model string, stop_round int, best_round int, best_val_loss double, "
                                "stopped_early boolean")


def stream_training_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stopping decision per training run after the log stream has been read."""
    return run_training_monitor(spark, folder)
