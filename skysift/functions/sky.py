"""Sky geometry as column expressions: unit vectors and great-circle distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCSEC_PER_DEG = 3600.0
ARCMIN_PER_DEG = 60.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def unit_vector(ra: Column | str, dec: Column | str) -> tuple[Column, Column, Column]:
    """Cartesian unit vector of a position given in degrees."""
    ra_r, dec_r = F.radians(_c(ra)), F.radians(_c(dec))
    cos_dec = F.cos(dec_r)
    return cos_dec * F.cos(ra_r), cos_dec * F.sin(ra_r), F.sin(dec_r)


def separation_deg(ra1: Column | str, dec1: Column | str, ra2: Column | str, dec2: Column | str) -> Column:
    """Great-circle separation in degrees by the haversine formula.

    It stays accurate at arcsecond scales, where an arccosine of the dot
    product loses most of its digits, and treats the 0/360 seam and the
    poles like any other place.
    """
    d1, d2 = F.radians(_c(dec1)), F.radians(_c(dec2))
    half_ddec = (d2 - d1) / 2.0
    half_dra = F.radians(_c(ra2) - _c(ra1)) / 2.0
    h = F.pow(F.sin(half_ddec), 2) + F.cos(d1) * F.cos(d2) * F.pow(F.sin(half_dra), 2)
    return F.degrees(2.0 * F.asin(F.least(F.lit(1.0), F.sqrt(h))))


def chord_to_deg(chord: Column) -> Column:
    """Angle in degrees subtended by a chord of the unit sphere."""
    return F.degrees(2.0 * F.asin(F.least(F.lit(1.0), chord / 2.0)))


def chord_for_deg(angle_deg: float) -> float:
    """Chord length of the unit sphere for an angle in degrees."""
    return 2.0 * math.sin(math.radians(angle_deg) / 2.0)
