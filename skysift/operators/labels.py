"""Morphology labels from volunteer vote fractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.functions.values import nan_to_null
from skysift.schema import DISK, SMOOTH, SPIRAL, UNCERTAIN


def morph_class(smooth: Column, disk: Column, spiral: Column, votes: Column,
                threshold: float = 0.8, min_votes: int = 20) -> Column:
    """The ordered vote rule; the first condition that holds gives the class.

    A comparison with NULL (or NaN, turned into NULL) is false, so a
    missing vote total passes the first test and a disk with no spiral
    fraction is Irregular.
    """
    s, d, sp = nan_to_null(smooth), nan_to_null(disk), nan_to_null(spiral)
    t = F.lit(threshold)
    return (F.when(votes < min_votes, UNCERTAIN)
            .when((s >= t) & (d >= t), "Lenticular")
            .when(s >= t, "Elliptical")
            .when((d >= t) & (sp >= t), "Spiral")
            .when(d >= t, "Irregular")
            .otherwise(UNCERTAIN))


def with_morph_class(df: DataFrame, votes_col: str = "total_votes_gz2", threshold: float = 0.8,
                     min_votes: int = 20) -> DataFrame:
    """Adds `morph_class` computed from the vote fraction columns of `df`."""
    return df.withColumn("morph_class", morph_class(
        F.col(SMOOTH), F.col(DISK), F.col(SPIRAL), F.col(votes_col), threshold, min_votes))


def label_votes(votes: DataFrame, threshold: float = 0.8, min_votes: int = 20) -> DataFrame:
    """One label per distinct vote object (`dr7objid`, `morph_class`).

    Rows repeated with the same `dr7objid` are copies, so any one of them
    gives the label; the de-duplication aggregates map-side first.
    """
    labelled = votes.select(
        "dr7objid",
        morph_class(F.col(SMOOTH), F.col(DISK), F.col(SPIRAL), F.col("total_votes"), threshold, min_votes
                    ).alias("morph_class"))
    return labelled.groupBy("dr7objid").agg(F.min("morph_class").alias("morph_class"))


def drop_uncertain(df: DataFrame) -> DataFrame:
    """Removes rows labelled Uncertain."""
    return df.where(F.col("morph_class") != UNCERTAIN)
