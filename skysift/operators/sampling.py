"""Reproducible splits, samples, class weights and epoch orderings.

Every random choice comes from a hash of (seed, purpose, key), so the
same input gives the same answer whatever the partitioning or run.
Exact per-group ranks are computed without one task per group: rows are
spread over hash buckets, ranked inside (group, bucket) in parallel, and
shifted by the running count of earlier buckets of their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.functions.hashing import hash_key

RANK_BUCKETS = 4096
SEED = 42


def exact_rank(df: DataFrame, group_cols: list[str], order_col: str, tie_col: str,
               buckets: int = RANK_BUCKETS, rank_col: str = "rank") -> DataFrame:
    """Dense 1..n rank per group by (bucket of order_col, order_col, tie_col).

    `order_col` is a 64-bit hash; its bucket spreads each group over
    `buckets` tasks. The bucket-count table (groups x buckets rows) is
    the only thing gathered per group.
    """
    b = F.pmod(F.col(order_col), F.lit(buckets)).alias("_b")
    with_b = df.withColumn("_b", b)
    counts = with_b.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    inner = Window.partitionBy(*group_cols, "_b").orderBy(order_col, tie_col)
    ranked = with_b.withColumn("_r", F.row_number().over(inner))
    # groups x buckets rows: bounded, so the offsets are broadcast.
    joined = ranked.join(F.broadcast(offsets), [*group_cols, "_b"])
    return joined.withColumn(rank_col, (F.col("_off") + F.col("_r")).cast("bigint")).drop("_b", "_r", "_off")


def split_counts(n):
    """Exact train / val / test sizes of a class of n: held = (3n + 5) div 10."""
    held = F.floor((3 * n + 5) / 10)
    test = F.floor((held + 1) / 2)
    return n - held, held - test, test


def stratified_split(units: DataFrame, seed: int = SEED, class_col: str = "morph_class") -> DataFrame:
    """70 / 15 / 15 split within each class, exact counts, reproducible.

    `units` has one row per `objid`. Returns objid, class and split.
    """
    keyed = units.withColumn("_h", hash_key(seed, "split", "objid"))
    ranked = exact_rank(keyed, [class_col], "_h", "objid")
    sizes = units.groupBy(class_col).agg(F.count(F.lit(1)).alias("_n"))
    train_n, val_n, _ = split_counts(F.col("_n"))
    sizes = sizes.select(class_col, train_n.alias("_train"), val_n.alias("_val"))
    # One row per class.
    x = ranked.join(F.broadcast(sizes), class_col)
    split = (F.when(F.col("rank") <= F.col("_train"), "train")
             .when(F.col("rank") <= F.col("_train") + F.col("_val"), "val").otherwise("test"))
    return x.select("objid", class_col, split.alias("split"))


def sample_per_class(units: DataFrame, n: int = 4, seed: int = SEED, class_col: str = "morph_class") -> DataFrame:
    """Up to `n` objids per class, chosen by hash order (reproducible)."""
    keyed = units.withColumn("_h", hash_key(seed, "sample", "objid"))
    w = Window.partitionBy(class_col).orderBy("_h", "objid")
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).select(class_col, "objid")


def class_weights(train_units: DataFrame, class_col: str = "morph_class") -> DataFrame:
    """Balanced weights n / (k * n_c) from training units."""
    counts = train_units.groupBy(class_col).agg(F.count(F.lit(1)).alias("n_train"))
    # One row per class: the window over it is tiny.
    all_w = Window.partitionBy()
    n = F.sum("n_train").over(all_w)
    k = F.count(F.lit(1)).over(all_w)
    return counts.select(class_col, F.col("n_train").cast("bigint"), (n / (k * F.col("n_train"))).alias("weight"))


def epoch_orders(units: DataFrame, epochs: int, seed: int = SEED, batch_size: int = 32) -> DataFrame:
    """Each unit once per epoch at a hash-ordered position 1..n, with its batch."""
    per_epoch = units.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    keyed = per_epoch.withColumn("_h", hash_key(seed, "epoch", "epoch", "objid"))
    ranked = exact_rank(keyed, ["epoch"], "_h", "objid", rank_col="position")
    return ranked.withColumn("batch", F.ceil(F.col("position") / batch_size).cast("bigint")).drop("_h")
