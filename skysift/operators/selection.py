"""Survey target selection: photometry joined to spectra, quality cuts and cones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.functions.sky import ARCMIN_PER_DEG, separation_deg
from skysift.schema import PHOTO_CATALOG_COLUMNS


@dataclass(frozen=True)
class QualityCuts:
    """Survey quality cuts; a NULL or NaN in a tested column fails it."""

    r_min: float = 14.0
    r_max: float = 17.77
    z_min: float = 0.02
    z_max: float = 0.25
    galaxy_only: bool = True


BRIGHT = QualityCuts()
FAINT = QualityCuts(r_max=19.5, galaxy_only=False)


def join_photo_spec(photo: DataFrame, spec: DataFrame) -> DataFrame:
    """Inner equi-join of objects and their spectra: one row per pair."""
    return photo.join(spec, photo["objid"] == spec["bestobjid"], "inner")


def cone_filter(ra: str, dec: str, ra0: float, dec0: float, radius_deg: float) -> tuple:
    """A pushable declination band and the exact strict cone test."""
    band = (F.col(dec) > dec0 - radius_deg) & (F.col(dec) < dec0 + radius_deg)
    exact = separation_deg(ra, dec, F.lit(ra0), F.lit(dec0)) < radius_deg
    return band, exact


def cone_search(df: DataFrame, ra0: float, dec0: float, radius_deg: float,
                ra: str = "ra", dec: str = "dec") -> DataFrame:
    """Rows strictly closer than `radius_deg` to (ra0, dec0), with the separation.

    The declination band reaches the Parquet scan as a pushed filter, so
    row groups far from the cone are skipped; the exact great-circle
    test runs on what remains.
    """
    band, exact = cone_filter(ra, dec, ra0, dec0, radius_deg)
    sep = separation_deg(ra, dec, F.lit(ra0), F.lit(dec0))
    return df.where(band).where(exact).withColumn("sep_arcmin", sep * ARCMIN_PER_DEG)


def select_targets(photo: DataFrame, spec: DataFrame, cuts: QualityCuts = BRIGHT,
                   cone: tuple[float, float, float] | None = None) -> DataFrame:
    """The 21-column catalog of object-spectrum pairs that pass the cuts.

    Filters are written per side so each reaches its own scan; the cone,
    when given as (ra0, dec0, radius_deg), keeps objects strictly inside.
    """
    p = photo.where(
        (F.col("clean") == 1) & (F.col("r") >= cuts.r_min) & (F.col("r") <= cuts.r_max) & ~F.isnan("r"))
    if cone is not None:
        band, exact = cone_filter("ra", "dec", *cone)
        p = p.where(band).where(exact)
    s = spec.where(
        (F.col("z") >= cuts.z_min) & (F.col("z") <= cuts.z_max) & ~F.isnan("z") & (F.col("zWarning") == 0))
    if cuts.galaxy_only:
        s = s.where(F.col("class") == "GALAXY")
    p = p.select(*PHOTO_CATALOG_COLUMNS)
    s = s.select("bestobjid", F.col("z").alias("redshift"), "zErr", "velDisp", "velDispErr")
    joined = join_photo_spec(p, s)
    return joined.select(*PHOTO_CATALOG_COLUMNS, "redshift", "zErr", "velDisp", "velDispErr")
