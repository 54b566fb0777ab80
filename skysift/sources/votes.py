"""The volunteer vote catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.functions.values import nan_to_null
from skysift.schema import VOTE_FRACTIONS

VOTE_COLUMNS = ["dr7objid", "ra", "dec"] + VOTE_FRACTIONS + ["total_votes"]


def read_votes(votes: DataFrame) -> DataFrame:
    """The eleven working columns of the vote catalog, renamed for merging.

    Columns are cast by name to a declared type; NaN becomes NULL; every
    other column is dropped. Fails when one of the eleven is missing.
    """
    missing = [c for c in VOTE_COLUMNS if c not in votes.columns]
    if missing:
        raise ValueError(f"vote catalog lacks columns {missing}")
    return votes.select(
        F.col("dr7objid").cast("bigint").alias("gz2_objid"),
        nan_to_null(F.col("ra").cast("double")).alias("gz2_ra"),
        nan_to_null(F.col("dec").cast("double")).alias("gz2_dec"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in VOTE_FRACTIONS],
        F.col("total_votes").cast("bigint").alias("total_votes_gz2"),
    )
