"""Feature and image stores: Parquet tables that reload exactly as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skysift.schema import IMAGE_TYPE
from skysift.sources.tables import read_if_stored

FEATURES_SCHEMA = T.StructType([
    T.StructField("objid", T.LongType()), T.StructField("morph_class", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType()))])
IMAGES_SCHEMA = T.StructType([T.StructField("objid", T.LongType()), T.StructField("image", IMAGE_TYPE)])
SCALER_SCHEMA = T.StructType([T.StructField("mean", T.ArrayType(T.DoubleType())),
                              T.StructField("scale", T.ArrayType(T.DoubleType()))])


def save_features(spark: SparkSession, features: DataFrame, path: str,
                  scaler: tuple[list[float], list[float]] | None = None) -> None:
    """Store ids, labels and feature arrays (and optionally the fitted scaler)."""
    features.select(*[F.col(f.name).cast(f.dataType) for f in FEATURES_SCHEMA.fields]).write.mode(
        "errorifexists").parquet(f"{path}/features")
    if scaler is not None:
        spark.createDataFrame([scaler], SCALER_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{path}/scaler")


def load_features(spark: SparkSession, path: str) -> tuple[DataFrame, tuple[list[float], list[float]] | None]:
    """The stored feature rows and the scaler stored with them (None if none was)."""
    features = spark.read.schema(FEATURES_SCHEMA).parquet(f"{path}/features")
    scaler = read_if_stored(spark, f"{path}/scaler", SCALER_SCHEMA)
    if scaler is None:
        return features, None
    row = scaler.first()
    return features, (list(row["mean"]), list(row["scale"]))


def save_images(images: DataFrame, path: str) -> None:
    """Store ids and image structs."""
    images.select(*[F.col(f.name).cast(f.dataType) for f in IMAGES_SCHEMA.fields]).write.mode(
        "errorifexists").parquet(path)


def load_images(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(IMAGES_SCHEMA).parquet(path)
