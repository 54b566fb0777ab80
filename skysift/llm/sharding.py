"""Cutting a corpus into contiguous shards of equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.plans.common import materialize

#: A cut moves to the edge of a group of equal texts when that shifts at most this share of a shard.
LEEWAY = 0.002


def shard_by_size(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal all documents into `shards` contiguous shards of near-equal bytes.

    Documents are ordered by a hash of their text, then id, so equal texts are
    neighbours. Each ordered partition adds up its sizes; those totals, summed
    in turn, tell every partition where in the corpus it starts, and the
    running size of each row decides its shard. A cut that falls into a small
    group of equal texts moves to the group's edge; a group that is too large
    for that is split, since shards could not be equal otherwise.

    Returns `doc_id`, `size` (UTF-8 bytes of the text and one more),
    `text_crc32`, `shard` and `slot`, the row's place in its shard from 0. A
    NULL text counts as empty. Rows that repeat each get a slot of their own;
    an empty table gives no rows, and other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("content"))
    ordered = (rows.repartitionByRange("content", "doc_id").sortWithinPartitions("content", "doc_id")
               .withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()))
    ordered = materialize(docs.sparkSession, ordered, "shards")

    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row"))
    within = Window.partitionBy("part").orderBy("line")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ordered.join(F.broadcast(starts), "part").select(  # one row for each partition
        "doc_id", "size", "text_crc32", "content",
        (F.col("first_byte") + F.sum("size").over(so_far)).alias("end"),
        (F.col("first_row") + F.row_number().over(within) - 1).alias("row"))

    total = totals.agg(F.sum("bytes")).first()[0] or 0
    targets = [total * i // shards for i in range(1, shards)]
    crossed = F.lit(False)
    for target in targets:
        crossed |= (F.col("end") - F.col("size") < target) & (F.col("end") >= target)
    groups = [row["content"] for row in placed.filter(crossed).select("content").distinct().collect()]
    edges = [edge for row in placed.filter(F.col("content").isin(groups)).groupBy("content").agg(
        F.min(F.col("end") - F.col("size")).alias("first"), F.max("end").alias("last")).collect()
        for edge in (row["first"], row["last"])]
    cuts = []
    for target in targets:
        edge = min(edges, key=lambda e: abs(e - target), default=target)
        cuts.append(edge if abs(edge - target) <= LEEWAY * total / shards else target)

    middle = F.col("end") - F.col("size") / 2
    shard = sum(((middle > cut).cast("int") for cut in cuts), F.lit(0))
    placed = placed.withColumn("shard", shard)
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row for each shard
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
