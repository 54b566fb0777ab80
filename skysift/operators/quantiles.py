"""Exact quantiles per group without gathering a whole group in one task.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer, which fails when one group holds a large share of
the data. Here the values are counted (repeats combine before the
shuffle), sorted into ranges by group and value, and stored. The number
of values per group and range then tells which range holds each wanted
rank, and only those ranges are read again to pick the values. A group
of any size may span any number of ranges, so there is one path for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.functions.values import is_missing
from skysift.plans.common import materialize


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, qs: list[float]) -> DataFrame:
    """Linear-interpolated quantiles of `value_col` per group.

    The quantile q of n values is the value at zero-based position
    q * (n - 1) of the sorted values, interpolated between neighbours.
    NULL and NaN are skipped, and so are groups with a NULL key. Returns
    `group_cols`, `q`, `n` and `value` for every group with a value.
    """
    values = df.where(~is_missing(value_col)).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    counted = values.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranges = counted.repartitionByRange(*group_cols, "_v").withColumn("_part", F.spark_partition_id())
    ranges = materialize(df.sparkSession, ranges, "value_counts")

    # One row per group and range: where in the group's order the range starts.
    group = Window.partitionBy(*group_cols)
    sizes = ranges.groupBy(*group_cols, "_part").agg(F.sum("_c").alias("_size"))
    starts = sizes.select(*group_cols, "_part", "_size", F.sum("_size").over(group).alias("n"),
                          (F.sum("_size").over(group.orderBy("_part")) - F.col("_size")).alias("_start"))
    position = F.col("q") * (F.col("n") - 1)
    ranks = F.array(F.struct(F.floor(position).alias("rank"), (1 - position + F.floor(position)).alias("weight")),
                    F.struct((F.floor(position) + 1).alias("rank"), (position - F.floor(position)).alias("weight")))
    wanted = starts.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs]))).withColumn(
        "_r", F.explode(ranks)).where((F.col("_r.weight") > 0) & (F.col("_r.rank") >= F.col("_start"))
                                      & (F.col("_r.rank") < F.col("_start") + F.col("_size")))
    # At most two ranks per quantile meet in one range.
    wanted = wanted.groupBy(*group_cols, "_part", "_start", "n").agg(
        F.collect_list(F.struct("q", "_r.rank", "_r.weight")).alias("_wanted"))

    end = F.sum("_c").over(Window.partitionBy(*group_cols, "_part").orderBy("_v")) + F.col("_start")
    picked = ranges.join(wanted, [*group_cols, "_part"]).withColumn("_end", end).select(
        *group_cols, "n", "_v", F.explode(F.filter("_wanted", lambda w: (w["rank"] < F.col("_end")) & (
            w["rank"] >= F.col("_end") - F.col("_c")))).alias("_w"))
    return picked.groupBy(*group_cols, F.col("_w.q").alias("q"), "n").agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.max_by("_w.weight", F.col("_w.rank")).alias("_f")
    ).select(*group_cols, "q", "n", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo"))).alias("value"))


def quantile_columns(df: DataFrame, group_cols: list[str], value_col: str, named_qs: dict[str, float]) -> DataFrame:
    """Exact quantiles pivoted to one column per name, one row per group."""
    qs = sorted(set(named_qs.values()))
    long = exact_quantiles(df, group_cols, value_col, qs)
    aggs = [F.first(F.when(F.col("q") == q, F.col("value")), ignorenulls=True).alias(name)
            for name, q in named_qs.items()]
    return long.groupBy(*group_cols).agg(F.first("n").alias("n"), *aggs)
