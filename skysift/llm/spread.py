"""Joins and numbering that stay balanced when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysift.plans.common import materialize

#: Tasks over which the rows of one key are spread, at most.
SALTS = 64


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], by: str) -> DataFrame:
    """`rows` joined to `table`, which has one row for each of the `keys`.

    The rows of one key are spread over up to SALTS tasks by a hash of the
    column `by`; a row of `table` is copied only to tasks that need it.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(by), F.lit(SALTS)))
    copies = salted.select(*keys, "salt").distinct().join(table, keys)
    return salted.join(copies, [*keys, "salt"]).drop("salt")


def numbered(rows: DataFrame, group: str, order: list[Column], keep: list[Column]) -> DataFrame:
    """The `keep` columns of all rows, with their place `at` in their group from 0.

    Rows are sorted in ranges, so one group may span many tasks. Each range
    only needs to know how many rows the group that it begins with had before.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).select(
        group, *keep, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line"))
    ordered = materialize(rows.sparkSession, ordered, "numbered")
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ordered.groupBy(group, "part").agg(F.count("*").alias("n")).select(
        group, "part", F.sum("n").over(earlier).alias("before")).filter("before > 0")
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy("line"))
    return ordered.join(F.broadcast(carried), [group, "part"], "left").withColumn(  # at most one row for each range
        "at", within - 1 + F.coalesce("before", F.lit(0))).drop("part", "line", "before")
