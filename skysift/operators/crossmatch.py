"""Nearest-neighbour matching of two sky catalogs within a tolerance.

A plain distance join is a nested loop. Instead both sides are mapped to
cells of a cubic grid over unit vectors: each right row lands in one
cell, and each left row is sent to the (at most eight) cells its
tolerance sphere touches. The match is then an equi-join on the cell,
an exact distance filter and a nearest-row aggregate, all of which
Spark distributes; the poles and the 0/360 seam need no special case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.functions.sky import ARCSEC_PER_DEG, chord_for_deg, chord_to_deg, unit_vector

CELL_FACTOR = 16.0


def _cells(x, y, z, lo: float, hi: float, cell: float):
    """Array of (cx, cy, cz) cells touched by the box [v + lo, v + hi] per axis."""
    def rng(v):
        return F.sequence(F.floor((v + lo) / cell), F.floor((v + hi) / cell))
    return F.flatten(F.transform(rng(x), lambda i: F.flatten(F.transform(
        rng(y), lambda j: F.transform(rng(z), lambda k: F.struct(
            i.alias("cx"), j.alias("cy"), k.alias("cz")))))))


def right_cells(right: DataFrame, right_key: str, right_pos: tuple[str, str], radius_arcsec: float,
                extra: list[str] = ()) -> DataFrame:
    """Right rows with their unit vector and the one grid cell they fall in."""
    chord = chord_for_deg(radius_arcsec / ARCSEC_PER_DEG)
    cell = chord * CELL_FACTOR
    rra, rdec = right_pos
    rx, ry, rz = unit_vector(F.col(rra), F.col(rdec))
    return (right.where(F.col(rra).isNotNull() & F.col(rdec).isNotNull())
            .select(F.col(right_key).alias("_rkey"), *extra, rx.alias("_rx"), ry.alias("_ry"), rz.alias("_rz"))
            .withColumn("cx", F.floor(F.col("_rx") / cell))
            .withColumn("cy", F.floor(F.col("_ry") / cell))
            .withColumn("cz", F.floor(F.col("_rz") / cell)))


def left_cells(left: DataFrame, left_keys: list[str], left_pos: tuple[str, str], radius_arcsec: float) -> DataFrame:
    """Left rows sent to every grid cell their tolerance sphere touches (at most eight)."""
    chord = chord_for_deg(radius_arcsec / ARCSEC_PER_DEG)
    cell = chord * CELL_FACTOR
    lra, ldec = left_pos
    lx, ly, lz = unit_vector(F.col(lra), F.col(ldec))
    l_sel = (left.where(F.col(lra).isNotNull() & F.col(ldec).isNotNull())
             .select(*left_keys, lx.alias("_lx"), ly.alias("_ly"), lz.alias("_lz")))
    return l_sel.select(*left_keys, "_lx", "_ly", "_lz", F.explode(
        _cells(F.col("_lx"), F.col("_ly"), F.col("_lz"), -chord, chord, cell)).alias("_cell")
    ).select(*left_keys, "_lx", "_ly", "_lz", "_cell.cx", "_cell.cy", "_cell.cz")


def pairs_within(lcells: DataFrame, rcells: DataFrame, left_keys: list[str], radius_arcsec: float,
                 extra: list[str] = ()) -> DataFrame:
    """(left keys, _rkey, extra, sep_arcsec) for every pair closer than the radius."""
    pairs = lcells.join(rcells, ["cx", "cy", "cz"], "inner")
    d = F.sqrt(F.pow(F.col("_lx") - F.col("_rx"), 2) + F.pow(F.col("_ly") - F.col("_ry"), 2)
               + F.pow(F.col("_lz") - F.col("_rz"), 2))
    sep = chord_to_deg(d) * ARCSEC_PER_DEG
    return pairs.select(*left_keys, "_rkey", *extra, sep.alias("sep_arcsec")).where(
        F.col("sep_arcsec") <= radius_arcsec)


def nearest_within(left: DataFrame, right: DataFrame, left_keys: list[str], right_key: str,
                   radius_arcsec: float = 1.0, left_pos: tuple[str, str] = ("ra", "dec"),
                   right_pos: tuple[str, str] = ("ra", "dec"), carry: list[str] = ()) -> DataFrame:
    """For each left row, its nearest right row within `radius_arcsec`.

    Returns `left_keys`, `right_key`, `sep_arcsec` and the columns of the
    right row that `carry` names; left rows with no
    right row in range (or a NULL position) are absent. An exact tie in
    separation goes to the smaller right key. Several left rows may share
    a right row. Left keys should identify a position: rows repeating a
    key are matched once.
    """
    carried = [F.struct(*carry).alias("_carried")] if carry else []
    near = pairs_within(left_cells(left, left_keys, left_pos, radius_arcsec),
                        right_cells(right, right_key, right_pos, radius_arcsec, carried), left_keys, radius_arcsec,
                        ["_carried"] if carry else [])
    best = near.groupBy(*left_keys).agg(F.min(F.struct("sep_arcsec", "_rkey", *(["_carried"] if carry else []))).alias("_m"))
    return best.select(*left_keys, F.col("_m._rkey").alias(right_key), F.col("_m.sep_arcsec").alias("sep_arcsec"),
                       *[F.col(f"_m._carried.{name}").alias(name) for name in carry])
