"""Colour indices, concentration, the 15-feature vector and z-scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.functions.values import nan_to_null
from skysift.schema import FEATURES


def colour(a: str, b: str) -> Column:
    """Difference of two magnitudes; NULL when either is NULL or NaN."""
    return nan_to_null(F.col(a)) - nan_to_null(F.col(b))


def concentration() -> Column:
    """petroR90_r / petroR50_r; NULL for a zero or missing divisor."""
    return F.try_divide(nan_to_null(F.col("petroR90_r")), nan_to_null(F.col("petroR50_r")))


def with_colours(df: DataFrame) -> DataFrame:
    """Adds u_g, g_r, r_i, i_z, u_r and concentration."""
    return df.withColumns({
        "u_g": colour("u", "g"), "g_r": colour("g", "r"), "r_i": colour("r", "i"),
        "i_z": colour("i", "z"), "u_r": colour("u", "r"), "concentration": concentration()})


def feature_vector(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """`objid`, `morph_class`, the ordered float feature array and `complete`.

    A row missing any feature or the label is not complete.
    """
    with_c = with_colours(df)
    cols = [nan_to_null(F.col(f)) for f in features]
    complete = F.col("morph_class").isNotNull()
    for c in cols:
        complete = complete & c.isNotNull()
    return with_c.select("objid", "morph_class", F.array(*[c.cast("float") for c in cols]).alias("features"),
                         complete.alias("complete"))


def feature_array(kind: str = "float", features: list[str] = FEATURES) -> Column:
    """The ordered features of a row that `with_colours` has completed; missing ones are NULL."""
    return F.array(*[nan_to_null(F.col(f)).cast(kind) for f in features])


def fit_scaler(df: DataFrame, vector_col: str = "features", size: int = len(FEATURES)) -> DataFrame:
    """Per-position mean and population deviation (0 replaced by 1) of an array column.

    Returns a one-row table with `mean` and `scale` arrays of doubles,
    computed in one distributed aggregation.
    """
    aggs = []
    for k in range(size):
        v = F.col(vector_col)[k].cast("double")
        aggs += [F.avg(v).alias(f"m{k}"), F.stddev_pop(v).alias(f"s{k}")]
    stats = df.agg(*aggs)
    scale = [F.when(F.col(f"s{k}") == 0, F.lit(1.0)).otherwise(F.col(f"s{k}")) for k in range(size)]
    return stats.select(F.array(*[F.col(f"m{k}") for k in range(size)]).alias("mean"),
                        F.array(*scale).alias("scale"))


def scaler_values(scaler: DataFrame) -> tuple[list[float], list[float]]:
    """The fitted means and scales as two short lists (one row, fixed width)."""
    row = scaler.first()
    return [float(x) for x in row["mean"]], [float(x) for x in row["scale"]]


def apply_scaler(df: DataFrame, means: list[float], scales: list[float], vector_col: str = "features",
                 out_col: str = "scaled") -> DataFrame:
    """Z-scores an array column with fitted means and scales, as floats."""
    params = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(s).alias("s")) for m, s in zip(means, scales)])
    scaled = F.zip_with(F.col(vector_col), params,
                        lambda v, p: ((v.cast("double") - p["m"]) / p["s"]).cast("float"))
    return df.withColumn(out_col, scaled)


def inverse_scale(df: DataFrame, means: list[float], scales: list[float], scaled_col: str = "scaled",
                  out_col: str = "unscaled") -> DataFrame:
    """Undoes `apply_scaler`: value * scale + mean, as doubles."""
    params = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(s).alias("s")) for m, s in zip(means, scales)])
    back = F.zip_with(F.col(scaled_col), params, lambda v, p: v.cast("double") * p["s"] + p["m"])
    return df.withColumn(out_col, back)
