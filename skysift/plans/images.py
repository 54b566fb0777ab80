"""Image jobs over stored cutout files and the labelled catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skysift.operators import images as im
from skysift.plans.catalog import labelled_catalog
from skysift.plans.cleaning import build_feature_table
from skysift.plans.common import materialize
from skysift.sources.npy import named_files
from skysift.sources.npy import read_image_files as decode_files
from skysift.sources.tables import read_table

log = logging.getLogger("skysift")

STRETCH_FACTORS = [100, 500, 1000, 5000]


def read_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cutout files decoded into image rows keyed by object id."""
    return decode_files(read_table(spark, folder, "image_files"))


def _ok_images(spark, folder) -> DataFrame:
    return read_image_files(spark, folder).where(F.col("status") == "ok")


def pending_images(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled objects with no readable stored image yet, so a job can resume."""
    objects = labelled_catalog(spark, folder).select("objid").distinct()
    stored = read_table(spark, folder, "image_files").where(F.col("path").rlike(r"/[0-9]+\.npy$"))
    # Decoding is needed to know a file is readable; only ids travel onward.
    ok_ids = decode_files(stored).where(F.col("status") == "ok").select("objid")
    return objects.join(ok_ids, "objid", "left_anti")


def attach_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled catalog row with the path of its stored image, or a flag that it has none."""
    cat = labelled_catalog(spark, folder).select("objid", "morph_class")
    files = read_table(spark, folder, "image_files").select("path", "modificationTime")
    ok = read_image_files(spark, folder).where(F.col("status") == "ok").select("path", "objid").join(files, "path")
    latest = ok.groupBy("objid").agg(F.max_by("path", F.struct("modificationTime", "path")).alias("image_path"))
    return cat.join(latest, "objid", "left").select(
        "objid", "morph_class", F.col("image_path").isNotNull().alias("has_image"), "image_path")


def preprocessed_images(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised 64 x 64 images of every readable stored file (lazy)."""
    return im.preprocess_images(_ok_images(spark, folder))


def preprocess_image_set(spark: SparkSession, folder: str) -> DataFrame:
    """Stretched, scaled and resized cutouts, stored with their ids.

    The processed set is written as Parquet and the stored copy returned;
    unreadable files and objects without a readable one are counted.
    """
    decoded = read_image_files(spark, folder)
    obs = Observation("image_decode")
    decoded = decoded.observe(obs, F.count(F.lit(1)).alias("files"),
                              F.count_if(F.col("status") != "ok").alias("unreadable"))
    stored = materialize(spark, im.preprocess_images(decoded.where(F.col("status") == "ok")), "image_set")
    named = named_files(read_table(spark, folder, "image_files")).select("objid").distinct()
    log.info("image set: %s; %s objects without a usable image", obs.get, named.join(stored, "objid", "left_anti").count())
    return stored


def image_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel min, max and mean per preprocessed image and over the set."""
    return im.image_stats(preprocessed_images(spark, folder))


def stretch_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The r channel of each stored cutout normalised under several stretch factors."""
    return im.stretch_sweep(_ok_images(spark, folder), STRETCH_FACTORS)


def percentile_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel of each stored cutout clipped to its 1st and 99th percentiles."""
    return im.percentile_clip(_ok_images(spark, folder))


def rgb_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Colour composites (red r, green g, blue i) of preprocessed cutouts."""
    return im.rgb_composite(preprocessed_images(spark, folder)).select("path", "objid", "rgb")


def object_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One label per labelled object (all its catalog rows share it)."""
    return labelled_catalog(spark, folder).groupBy("objid").agg(F.max("morph_class").alias("morph_class"))


def label_images(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocessed images whose object has a label, with that label."""
    images = preprocessed_images(spark, folder).select("path", "objid")
    return images.join(object_labels(spark, folder), "objid", "inner").select("path", "objid", "morph_class")


def align(features: DataFrame, images: DataFrame) -> DataFrame:
    """Feature rows paired with images on shared ids, one per id.

    Per id the first feature row (smallest features array) and the image
    with the smallest path are kept.
    """
    f = features.groupBy("objid").agg(F.min(F.struct("features", "morph_class")).alias("_f"))
    i = images.groupBy("objid").agg(F.min_by("image", "path").alias("image"))
    return f.join(i, "objid").select("objid", F.col("_f.morph_class").alias("morph_class"),
                                     F.col("_f.features").alias("features"), "image")


def align_modalities(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's feature row paired with its preprocessed image."""
    return align(build_feature_table(spark, folder), preprocessed_images(spark, folder))


def export_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the preprocessed images as one `.npy` file per object.

    Files go to a new folder under the shared folder; an object with
    several stored cutouts is exported once (smallest path). A file that
    already exists is kept, so a rerun into the same folder resumes.
    """
    from skysift.session import new_output_path
    from skysift.sources.npy import write_image_files
    images = preprocess_image_set(spark, folder)
    first = images.groupBy("objid").agg(F.min_by("image", "path").alias("image"))
    return write_image_files(first, new_output_path(spark, "image_export"))
