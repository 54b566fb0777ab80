"""Shared steps of the jobs: materialising, observing and reporting."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skysift.session import new_output_path
from skysift.sources.catalog import read_csv, write_csv

log = logging.getLogger("skysift")


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back.

    This cuts the lineage: later passes read the stored rows instead of
    recomputing joins, and a lost executor costs a re-read, not a rerun.
    """
    path = new_output_path(spark, job)
    df.write.mode("errorifexists").parquet(path)
    # The schema is known: reading it back needs no footer scan.
    return spark.read.schema(df.schema).parquet(path)


def write_csv_observed(spark: SparkSession, df: DataFrame, job: str, schema, metrics: list[Column]
                       ) -> tuple[DataFrame, dict, str]:
    """Write `df` as CSV while gathering `metrics` in the same pass.

    Returns the table read back with its declared schema, the metric
    values and the path written.
    """
    obs = Observation(job)
    observed = df.observe(obs, *metrics) if metrics else df
    path = new_output_path(spark, job)
    write_csv(observed, path)
    values = obs.get if metrics else {}
    log.info("%s written to %s: %s", job, path, values)
    return read_csv(spark, path, schema, check_header=False), values, path


def missing_metrics(columns: list[str], numeric: set[str]) -> list[Column]:
    """Count of rows and of NULL (or NaN) values per column."""
    out = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        miss = F.col(c).isNull() | F.isnan(c) if c in numeric else F.col(c).isNull()
        out.append(F.count_if(miss).alias(f"missing_{c}"))
    return out
