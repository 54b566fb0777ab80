"""Reading the input tables of a folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table `name` (one Parquet file or folder) inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, required: list[str] | None = None) -> DataFrame:
    """Read one input table, failing early when it or a needed column is absent."""
    path = table_path(folder, name)
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"input table {name!r} not found at {path}")
    df = spark.read.parquet(path)
    if required:
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise ValueError(f"table {name!r} lacks columns {missing}")
    return df


def read_if_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at `path`, or None where nothing has been stored yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None):
    """Read a table as a stream of newly listed Parquet files.

    The path is given as a pattern so a table stored as one file and a
    table stored as a folder of files are both watched for new files.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    pattern = path[:-1] + "[" + path[-1] + "]"
    if os.path.isdir(path):
        pattern = path.rstrip("/") + "/*.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def require_rows(df: DataFrame, what: str) -> None:
    """Fail when a DataFrame has no rows; reads at most one row."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
