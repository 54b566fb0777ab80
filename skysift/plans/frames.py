"""Frame jobs: decoding frame files, matching objects to frames and cutting images."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skysift.operators import frames as fr
from skysift.plans.catalog import labelled_catalog
from skysift.plans.common import materialize
from skysift.plans.images import pending_images
from skysift.session import shared_dir
from skysift.sources.fits import decode_frames as decode_files
from skysift.sources.fits import read_headers
from skysift.sources.npy import read_image_files as decode_images
from skysift.sources.stores import IMAGES_SCHEMA
from skysift.sources.tables import read_if_stored, read_table

log = logging.getLogger("skysift")

CUTOUT_BANDS = ["g", "r", "i"]
CUTOUT_SIZE = 64
#: Targets of one frame that are cut together, about.
TARGETS = 2000


def decode_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frame files decoded into frame rows; unusable files become failed rows."""
    return decode_files(read_table(spark, folder, "frame_files"))


def match_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Per object and band, the covering frame nearest its centre and the pixel position."""
    photo = read_table(spark, folder, "photo_obj").select("objid", "ra", "dec")
    return fr.match_frames(photo, frame_headers(spark, folder))


def frame_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Band, size and position of the usable frames, stored once as matching reads them twice."""
    return materialize(spark, read_headers(read_table(spark, folder, "frame_files")), "frame_headers")


def cutouts_for(spark: SparkSession, folder: str, objects: DataFrame, bands: list[str] = CUTOUT_BANDS,
                size: int = CUTOUT_SIZE) -> DataFrame:
    """Stacked cutouts of `objects` (objid, ra, dec); only frames that hold some of them are decoded."""
    matches = fr.match_frames(objects, frame_headers(spark, folder).where(F.col("band").isin(bands)))
    # A crowded frame is cut by several tasks, each of which reads it for some of its targets.
    matches = materialize(spark, matches, "frame_targets")
    parts = matches.groupBy("path").agg(F.expr(f"count(*) div {TARGETS} + 1").alias("parts"))
    part = F.pmod(F.xxhash64("objid"), F.col("parts"))
    targets = matches.join(parts, "path").groupBy("path", part.alias("part")).agg(
        F.collect_list(F.struct("objid", "x", "y")).alias("targets")).drop("part")
    files = read_table(spark, folder, "frame_files").select("path", "content").join(targets, "path")
    return fr.stack_bands(fr.cut_from_files(files, size), bands, size)


def extract_cutouts(spark: SparkSession, folder: str) -> DataFrame:
    """64 x 64 g, r, i cutouts of every object covered in all three bands."""
    return cutouts_for(spark, folder, read_table(spark, folder, "photo_obj").select("objid", "ra", "dec"))


def frames_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame that labelled objects without an image still need, once, with the number of objects waiting.

    An object needs the g, r and i frames of the field that it was imaged in.
    Frames count as present if a file decodes, whatever its path; broken files
    and further copies change nothing. So an image job that fetches this list
    downloads nothing twice, and finds it empty afterwards.
    """
    photo = read_table(spark, folder, "photo_obj").select("objid", "run", "camcol", "field")
    fields = pending_images(spark, folder).join(photo, "objid").groupBy("run", "camcol", "field").agg(
        F.count_distinct("objid").alias("n_objects"))
    needed = fields.select("run", "camcol", "field", F.explode(F.array(*map(F.lit, CUTOUT_BANDS))).alias("band"), "n_objects")
    present = read_headers(read_table(spark, folder, "frame_files")).select("run", "camcol", "field", "band")
    return needed.join(present, ["run", "camcol", "field", "band"], "left_anti")


def fetch_cutouts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Resumable image job: cut images for labelled objects with no stored image yet.

    Images are added to the folder `store` (by default one under the shared
    folder that belongs to `folder`), so a run after an interrupted or
    finished one cuts only what is missing and replaces nothing. Each object
    gets status 'ok' with its image, or 'no_frames' when a band lacks a
    covering usable frame.
    """
    store = store or f"{shared_dir(spark)}/skysift/cutouts/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    cat = labelled_catalog(spark, folder)
    objects = cat.groupBy("objid").agg(F.min(F.struct("ra", "dec")).alias("p")).select("objid", "p.ra", "p.dec")
    given = decode_images(read_table(spark, folder, "image_files")).where(F.col("status") == "ok").select("objid")
    wanted = materialize(spark, objects.join(given, "objid", "left_anti"), "wanted_cutouts")
    before = read_if_stored(spark, store, IMAGES_SCHEMA)
    pending = wanted if before is None else wanted.join(before.select("objid"), "objid", "left_anti")
    new = Observation("new_cutouts")
    cutouts_for(spark, folder, pending).observe(new, F.count(F.lit(1)).alias("fetched")).write.mode("append").parquet(store)
    result = wanted.select("objid").join(spark.read.schema(IMAGES_SCHEMA).parquet(store), "objid", "left").select(
        "objid", F.when(F.col("image").isNotNull(), "ok").otherwise("no_frames").alias("status"), "image")
    counts = {r["status"]: r["count"] for r in result.groupBy("status").count().collect()}
    log.info("cutouts in %s: %s fetched, %s skipped as stored, %s failed", store, new.get["fetched"],
             counts.get("ok", 0) - new.get["fetched"], counts.get("no_frames", 0))
    return result
