"""The object catalog as text: typed reads that keep raw tokens, and CSV writes."""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skysift.functions.values import token_to_double, token_to_long
from skysift.schema import CATALOG_COLUMNS


def parse_catalog_tokens(text: DataFrame) -> DataFrame:
    """Typed catalog values with each raw token beside its value.

    `objid` is read as a 64-bit integer straight from its text; every
    other token is trimmed and read as a double (exponents allowed, NULL
    for empty, 'nan' or non-numbers). Typed and raw columns come from the
    same scan, so the written digits survive for the precision checks.
    """
    missing = [c for c in CATALOG_COLUMNS if c not in text.columns]
    if missing:
        raise ValueError(f"catalog lacks columns {missing}")
    typed = [token_to_long("objid").alias("objid")]
    typed += [token_to_double(c).alias(c) for c in CATALOG_COLUMNS[1:]]
    raw = [F.col(c).cast("string").alias(f"{c}_raw") for c in CATALOG_COLUMNS[1:]]
    return text.select(*typed, *raw)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header row and no index column."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema, check_header: bool = True) -> DataFrame:
    """Read a CSV with a header row, casting by column name.

    The header is checked against the schema so that a reordered file
    cannot bind values to the wrong names; a job reading back the file it
    has just written with that schema may skip the check.
    """
    if check_header:
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        missing = [f.name for f in schema.fields if f.name not in raw.columns]
        if missing:
            raise ValueError(f"{path} lacks columns {missing}")
    else:
        # Columns are in schema order: read them as text without a header scan.
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        raw = spark.read.option("header", True).schema(text).csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_by_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns, as text, of CSV files that may each have their columns in another order.

    `path` names a file, a folder or a pattern. Spark reads all files of one
    call in the order of a single header, so files are read together with
    those of the same header. Fails when there is no file, or when one lacks
    a column, naming it.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.collect():  # one short row for each file
        files.setdefault(row["header"].removeprefix("\ufeff"), []).append(row["file"])
    if not files:
        raise ValueError(f"{path} holds no file with a header row")
    out = None
    for header, paths in sorted(files.items()):
        names = next(csv.reader([header]))
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{paths[0]} lacks columns {missing}")
        text = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        rows = spark.read.option("header", True).option("enforceSchema", True).option("escape", '"').schema(text).csv(
            [unquote(p) for p in paths]).select(*[F.col(f"c{names.index(c)}").alias(c) for c in columns])
        out = rows if out is None else out.union(rows)
    return out
