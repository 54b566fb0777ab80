"""Catalog cleaning: restoring lost decimal points, precision and range filters.

Values read from text sometimes lost their decimal point (16106 for
16.106). Two repairs exist: one judges by the value alone, the other by
the raw token having no dot. A separate filter drops rows written with
unusually few decimals, judged on the original tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.functions.values import decimal_places

# Plausible ranges of the repairable columns (inclusive bounds).
REPAIR_RANGES = {
    "u": (10.0, 25.0), "g": (10.0, 25.0), "r": (10.0, 25.0), "i": (10.0, 25.0), "z": (10.0, 25.0),
    "petroRad_r": (0.1, 200.0), "petroR90_r": (0.1, 200.0), "petroR50_r": (0.1, 100.0),
    "velDisp": (10.0, 600.0), "velDispErr": (0.5, 200.0),
}

# Columns whose written precision is checked by the precision filter.
PRECISION_COLUMNS = ["u", "g", "r", "i", "z", "petroRad_r", "petroR50_r", "petroR90_r",
                     "deVAB_r", "expAB_r", "redshift", "zErr", "velDispErr"]


def _in_range(v: Column, lo, hi) -> Column:
    return (v >= lo) & (v <= hi)


def value_repair(v: Column, lo, hi) -> Column:
    """v / 1000 when v is whole, above the range and lands inside it; else v."""
    cand = v / 1000.0
    fix = v.isNotNull() & (v == F.floor(v)) & (v > hi) & _in_range(cand, lo, hi)
    return F.when(fix, cand).otherwise(v)


def token_repair(v: Column, raw: Column, lo, hi) -> Column:
    """v / 1000 when the raw token has no dot and v / 1000 lands in range; else v."""
    cand = v / 1000.0
    fix = v.isNotNull() & raw.isNotNull() & ~raw.contains(".") & _in_range(cand, lo, hi)
    return F.when(fix, cand).otherwise(v)


def _cells(parsed_cols: list[str]) -> Column:
    """The repairable cells of a row as an array of (column, token, value, lo, hi)."""
    return F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}_raw").alias("token"),
                              F.col(c).alias("v"), F.lit(REPAIR_RANGES[c][0]).alias("lo"),
                              F.lit(REPAIR_RANGES[c][1]).alias("hi")) for c in parsed_cols])


# The repairs run inside array lambdas: a lambda reads its cell once, so
# the nested tests do not copy the parsing expression into the plan.
def _by_value(s: Column) -> Column:
    return value_repair(s["v"], s["lo"], s["hi"])


def _by_token(s: Column, v: Column) -> Column:
    return token_repair(v, s["token"], s["lo"], s["hi"])


def _changes(parsed: DataFrame, repair) -> DataFrame:
    cells = F.transform(_cells(list(REPAIR_RANGES)), lambda s: F.struct(
        s["column"].alias("column"), s["token"].alias("token"), s["v"].alias("old_value"),
        repair(s).alias("new_value")))
    changed = F.filter(cells, lambda s: s["old_value"] != s["new_value"])
    return parsed.select("objid", F.explode(changed).alias("_c")).select(
        "objid", "_c.column", "_c.token", "_c.old_value", "_c.new_value")


def repair_values_changes(parsed: DataFrame) -> DataFrame:
    """One row per cell the value-based repair changes."""
    return _changes(parsed, _by_value)


def repair_tokens_changes(parsed: DataFrame) -> DataFrame:
    """One row per cell the token-based repair changes."""
    return _changes(parsed, lambda s: _by_token(s, s["v"]))


def repaired(parsed: DataFrame) -> DataFrame:
    """Value repair, then token repair on its result; adds `_repaired_cells`.

    A cell may be divided twice (a radius written 150000 becomes 0.15);
    it then counts once in `_repaired_cells`.
    """
    names = list(REPAIR_RANGES)
    fixed = F.transform(_cells(names), lambda s: _by_token(s, _by_value(s)))
    step = parsed.withColumn("_fixed", fixed)
    changed = F.zip_with(F.array(*[F.col(c) for c in names]), F.col("_fixed"),
                         lambda old, new: F.coalesce(old != new, F.lit(False)))
    step = step.withColumn("_repaired_cells", F.size(F.filter(changed, lambda x: x)))
    step = step.withColumns({c: F.col("_fixed")[k] for k, c in enumerate(names)})
    return step.drop("_fixed")


def decimals_long(text: DataFrame, columns: list[str] = PRECISION_COLUMNS) -> DataFrame:
    """(column, decimals) per row and checked column of a text table."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), decimal_places(F.col(c)).alias("decimals"))
                      for c in columns])
    return text.select(F.explode(cells).alias("_c")).select("_c.column", "_c.decimals")


def precision_profile(text: DataFrame, columns: list[str] = PRECISION_COLUMNS) -> DataFrame:
    """Most common decimal count per column (ties to the smaller) and its threshold."""
    counts = decimals_long(text, columns).groupBy("column", "decimals").agg(F.count(F.lit(1)).alias("n"))
    mode = counts.groupBy("column").agg(F.max(F.struct(F.col("n"), (-F.col("decimals")).alias("neg"))).alias("_m"))
    m = (-F.col("_m.neg")).cast("int")
    thr = F.when(m >= 3, F.greatest(F.lit(2), m - 2)).cast("int")
    return mode.select("column", m.alias("mode"), thr.alias("threshold"))


def precision_keep(thresholds: dict[str, int | None]) -> Column:
    """True for rows whose checked tokens all meet their column's threshold."""
    keep = F.lit(True)
    for c, t in thresholds.items():
        if t is not None:
            keep = keep & (decimal_places(F.col(c)) >= t)
    return keep


def sentinel_keep(v: Column, measured_only: bool = False) -> Column:
    """velDisp = 0 (unmeasured) or below 1000; NULL or NaN fails.

    With `measured_only`, only measured values (velDisp > 0) below 1000 pass.
    """
    if measured_only:
        return F.coalesce(~F.isnan(v) & (v > 0) & (v < 1000.0), F.lit(False))
    return F.coalesce(~F.isnan(v) & ((v == 0) | (v < 1000.0)), F.lit(False))
