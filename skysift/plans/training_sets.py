"""Training-set preparation jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.operators import sampling as sm
from skysift.operators.features import apply_scaler, fit_scaler, scaler_values
from skysift.plans.cleaning import FEATURE_TABLE_CTE, build_feature_table


def feature_units(features: DataFrame) -> DataFrame:
    """One row per objid: its label from the row with the smallest features array."""
    first = features.groupBy("objid").agg(F.min(F.struct("features", "morph_class")).alias("_f"))
    return first.select("objid", F.col("_f.morph_class").alias("morph_class"))


def split_of(features: DataFrame) -> DataFrame:
    return sm.stratified_split(feature_units(features))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train, validation or test for every labelled object, 70/15/15 per class."""
    return split_of(build_feature_table(spark, folder))


def sample_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Up to four objects per class, reproducibly, for visual inspection."""
    return sm.sample_per_class(feature_units(build_feature_table(spark, folder)))


def _weights(split: DataFrame) -> DataFrame:
    return sm.class_weights(split.where(F.col("split") == "train"))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights from the training split."""
    return _weights(split_of(build_feature_table(spark, folder)))


def epoch_batches(spark: SparkSession, folder: str, epochs: int = 3, batch_size: int = 32) -> DataFrame:
    """Training rows reshuffled every epoch into batches, with class weights."""
    split = split_of(build_feature_table(spark, folder))
    train = split.where(F.col("split") == "train")
    weights = _weights(split).select("morph_class", "weight")
    # One row per class.
    units = train.join(F.broadcast(weights), "morph_class").select("objid", "weight")
    ordered = sm.epoch_orders(units, epochs, batch_size=batch_size)
    return ordered.select(F.col("epoch").cast("int"), "position", "batch", "objid", "weight")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scored features, fitted on every feature row."""
    ft = build_feature_table(spark, folder)
    means, scales = scaler_values(fit_scaler(ft))
    return apply_scaler(ft, means, scales).select("objid", "morph_class", "scaled")


def split_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Objects per class within each split, with the class's share of the split."""
    from pyspark.sql import Window
    split = split_of(build_feature_table(spark, folder))
    counts = split.groupBy("split", "morph_class").agg(F.count(F.lit(1)).alias("n"))
    # One row per split and class: the window over it is small.
    total = F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", "morph_class", F.col("n").cast("bigint"), (F.col("n") * 100.0 / total).alias("pct"))


# Reference SQL (DuckDB dialect) for the jobs whose results are fixed.

def _units_sql() -> str:
    return "WITH " + FEATURE_TABLE_CTE + """,
units AS (SELECT objid, arg_min(morph_class, features) AS morph_class FROM features GROUP BY objid),
sizes AS (SELECT morph_class, count(*) AS n FROM units GROUP BY morph_class),
train AS (SELECT morph_class, n - CAST(floor((3 * n + 5) / 10) AS BIGINT) AS n_train FROM sizes)
"""


CLASS_WEIGHTS_SQL = _units_sql() + """
SELECT morph_class, n_train, sum(n_train) OVER () / (count(*) OVER () * n_train) AS weight
FROM train WHERE n_train > 0"""

STANDARD_SCALE_SQL = "WITH " + FEATURE_TABLE_CTE + """,
rows AS (SELECT row_number() OVER () AS rid, objid, morph_class, features FROM features),
cells AS (SELECT rid, k, CAST(features[k] AS DOUBLE) AS v FROM rows, range(1, 16) r(k)),
stats AS (SELECT k, avg(v) AS m, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS s
          FROM cells GROUP BY k),
scaled AS (SELECT c.rid, list(CAST((c.v - st.m) / st.s AS FLOAT) ORDER BY c.k) AS scaled
           FROM cells c JOIN stats st USING (k) GROUP BY c.rid)
SELECT r.objid, r.morph_class, s.scaled FROM rows r JOIN scaled s USING (rid)"""

SPLIT_CLASS_DISTRIBUTION_SQL = _units_sql() + """,
parts AS (
  SELECT morph_class, n, CAST(floor((3 * n + 5) / 10) AS BIGINT) AS held FROM sizes),
counts AS (
  SELECT 'train' AS split, morph_class, n - held AS n FROM parts
  UNION ALL SELECT 'val', morph_class, held - CAST(floor((held + 1) / 2) AS BIGINT) FROM parts
  UNION ALL SELECT 'test', morph_class, CAST(floor((held + 1) / 2) AS BIGINT) FROM parts)
SELECT split, morph_class, n, 100.0 * n / sum(n) OVER (PARTITION BY split) AS pct FROM counts WHERE n > 0"""
