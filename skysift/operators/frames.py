"""Finding the frames that cover objects and cutting images from them.

Frames are matched to objects by an equi-join on cells of a cubic grid
over unit vectors (each frame is sent to the cells its footprint
touches, each object to one cell), then an exact gnomonic projection
tests coverage. Frame pixels are never joined to objects: object
positions are gathered per frame and each frame's pixels are read once
to cut all of its cutouts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.functions.sky import unit_vector
from skysift.operators.crossmatch import _cells
from skysift.schema import IMAGE_TYPE
from skysift.sources.fits import decode_frame
from skysift.sources.npy import image_struct


def sky_to_pixel(ra: Column, dec: Column, wcs: Column) -> tuple[Column, Column, Column]:
    """1-based pixel (x, y) of a sky position on a tangent-plane frame, and cos c.

    Gnomonic projection about (crval1, crval2) to standard coordinates in
    degrees, then the inverse CD matrix, plus (crpix1, crpix2). Points
    with cos c <= 0 lie on the far side and have no valid position.
    """
    a, d = F.radians(ra), F.radians(dec)
    a0, d0 = F.radians(wcs["crval1"]), F.radians(wcs["crval2"])
    cos_c = F.sin(d0) * F.sin(d) + F.cos(d0) * F.cos(d) * F.cos(a - a0)
    xi = F.degrees(F.cos(d) * F.sin(a - a0) / cos_c)
    eta = F.degrees((F.cos(d0) * F.sin(d) - F.sin(d0) * F.cos(d) * F.cos(a - a0)) / cos_c)
    det = wcs["cd1_1"] * wcs["cd2_2"] - wcs["cd1_2"] * wcs["cd2_1"]
    dx = (wcs["cd2_2"] * xi - wcs["cd1_2"] * eta) / det
    dy = (-wcs["cd2_1"] * xi + wcs["cd1_1"] * eta) / det
    return wcs["crpix1"] + dx, wcs["crpix2"] + dy, cos_c


def frame_radius_deg(frames: DataFrame) -> Column:
    """Angular half-diagonal of each frame (degrees), from its CD matrix."""
    w = F.col("wcs")
    sx = F.sqrt(F.pow(w["cd1_1"], 2) + F.pow(w["cd2_1"], 2))
    sy = F.sqrt(F.pow(w["cd1_2"], 2) + F.pow(w["cd2_2"], 2))
    # distance from the reference pixel to the farthest corner, in pixels, times the scale
    fx = F.greatest(F.abs(w["crpix1"] - 0.5), F.abs(F.col("width") + 0.5 - w["crpix1"]))
    fy = F.greatest(F.abs(w["crpix2"] - 0.5), F.abs(F.col("height") + 0.5 - w["crpix2"]))
    return F.sqrt(F.pow(fx * sx, 2) + F.pow(fy * sy, 2))


JOIN_SALTS = 16


def match_frames(objects: DataFrame, frames: DataFrame, salts: int = JOIN_SALTS) -> DataFrame:
    """For each object and band, the covering frame whose centre is nearest.

    `frames` holds decoded usable frames (path, band, width, height, wcs);
    returns objid, band, path, x, y. Ties go to the smaller path.

    A frame's cells are between two and four of its radii wide, in powers of
    two, and each object has one cell per width in use. So a frame whose
    header claims half the sky widens its own cells, not those of others.
    A densely observed region puts many objects in one cell. Objects
    therefore carry a salt drawn from their id, and each frame's cell rows
    (metadata only, no pixels) are repeated once per salt, spreading a hot
    cell over `salts` tasks.
    """
    w, radius = F.col("wcs"), frame_radius_deg(frames)
    singular = w["cd1_1"] * w["cd2_2"] - w["cd1_2"] * w["cd2_1"] == 0
    meta = frames.where(~singular & ~F.isnan(radius)).select(
        "path", "band", "width", "height", "wcs",
        (2.0 * F.sin(F.radians(F.least(radius * 1.01, F.lit(90.0))) / 2.0)).alias("_chord"))
    meta = meta.withColumn("_cell", F.pow(F.lit(2.0), F.greatest(F.ceil(F.log2(2.0 * F.col("_chord"))), F.lit(-24))))
    # At most 27 widths, from 2^-24 to 2^2.
    widths = [r["_cell"] for r in meta.select("_cell").distinct().collect()]
    if not widths:
        return objects.sparkSession.createDataFrame([], "objid long, band string, path string, x double, y double")
    fx, fy, fz = unit_vector(F.col("wcs.crval1"), F.col("wcs.crval2"))
    frame_cells = meta.select("*", F.explode(_cells(fx, fy, fz, -F.col("_chord"), F.col("_chord"), F.col("_cell"))
                                             ).alias("_c")).select(
        "path", "band", "width", "height", "wcs", "_cell", "_c.cx", "_c.cy", "_c.cz",
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    ox, oy, oz = unit_vector(F.col("ra"), F.col("dec"))
    obj = objects.where(F.col("ra").isNotNull() & F.col("dec").isNotNull()).select(
        "objid", "ra", "dec", ox.alias("_x"), oy.alias("_y"), oz.alias("_z"),
        F.explode(F.array(*[F.lit(c) for c in widths])).alias("_cell"),
        F.pmod(F.xxhash64("objid"), F.lit(salts)).cast("int").alias("_salt"))
    obj = obj.select("objid", "ra", "dec", "_cell", "_salt", *[
        F.floor(F.col(v) / F.col("_cell")).alias(c) for v, c in (("_x", "cx"), ("_y", "cy"), ("_z", "cz"))])
    pairs = obj.join(frame_cells, ["_cell", "cx", "cy", "cz", "_salt"])
    x, y, cos_c = sky_to_pixel(F.col("ra"), F.col("dec"), F.col("wcs"))
    pos = pairs.select("objid", "band", "path", "width", "height", x.alias("x"), y.alias("y"), cos_c.alias("_cc"))
    covered = pos.where((F.col("_cc") > 0) & (F.col("x") >= 0.5) & (F.col("x") <= F.col("width") + 0.5)
                        & (F.col("y") >= 0.5) & (F.col("y") <= F.col("height") + 0.5))
    d2 = F.pow(F.col("x") - (F.col("width") + 1) / 2.0, 2) + F.pow(F.col("y") - (F.col("height") + 1) / 2.0, 2)
    best = covered.groupBy("objid", "band").agg(F.min(F.struct(d2.alias("d2"), "path", "x", "y")).alias("_b"))
    return best.select("objid", "band", "_b.path", "_b.x", "_b.y")


def cut_window(pixels: np.ndarray, width: int, height: int, x: float, y: float, size: int) -> np.ndarray:
    """A size x size window around 1-based (x, y), zero outside the frame."""
    img = pixels.reshape(height, width)
    col0 = math.ceil((x - 1) - size / 2)
    row0 = math.ceil((y - 1) - size / 2)
    out = np.zeros((size, size), dtype=np.float32)
    r_lo, r_hi = max(row0, 0), min(row0 + size, height)
    c_lo, c_hi = max(col0, 0), min(col0 + size, width)
    if r_lo < r_hi and c_lo < c_hi:
        out[r_lo - row0:r_hi - row0, c_lo - col0:c_hi - col0] = img[r_lo:r_hi, c_lo:c_hi]
    return out


def cut_from_files(files: DataFrame, size: int = 64) -> DataFrame:
    """Cutouts of every target listed on a frame file (content, targets).

    A frame's pixels are decoded where its file is read and go no further.
    Returns objid, band and the flat size x size window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, targets in zip(batch.column("content"), batch.column("targets")):
                frame = decode_frame(content.as_py())
                ids, xs, ys = (targets.values.field(k) for k in ("objid", "x", "y"))
                data = np.concatenate([cut_window(frame["pixels"], frame["width"], frame["height"], x, y, size).ravel()
                                       for x, y in zip(xs.to_numpy(), ys.to_numpy())])
                offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * size * size)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([frame["band"]] * len(ids), pa.string()), pa.ListArray.from_arrays(offsets, data)],
                    names=["objid", "band", "data"])
    return files.select("content", "targets").mapInArrow(run, "objid bigint, band string, data array<float>")


def stack_bands(cut: DataFrame, bands: list[str], size: int = 64) -> DataFrame:
    """Objects with a cutout in every band, stacked channels-last in band order."""
    per = cut.where(F.col("band").isin(bands)).groupBy("objid").agg(
        *[F.first(F.when(F.col("band") == b, F.col("data")), ignorenulls=True).alias(f"band_{b}") for b in bands])

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = [batch.column(f"band_{b}").flatten().to_numpy().reshape(-1, size, size) for b in bands]
            yield pa.RecordBatch.from_arrays([batch.column("objid"), image_struct(list(np.stack(planes, axis=-1)))],
                                             names=["objid", "image"])
    return per.dropna().mapInArrow(stack, f"objid bigint, image {IMAGE_TYPE.simpleString()}")
