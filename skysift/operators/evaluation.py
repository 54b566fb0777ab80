"""Classifier evaluation over tables of scored rows.

Input rows carry `model`, `objid`, `y_true` and a `probability` array
in class order. All metrics come from one confusion-count table per
model, which is tiny however many rows were scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysift.schema import CLASSES


def class_array(classes: list[str] = CLASSES) -> Column:
    return F.array(*[F.lit(c) for c in classes])


def argmax_label(prob: Column, classes: list[str] = CLASSES) -> Column:
    """Class at the first position holding the largest probability."""
    pos = F.array_position(prob, F.array_max(prob))
    return F.element_at(class_array(classes), pos.cast("int"))


def distinct_scored(pred: DataFrame) -> DataFrame:
    """One row per (model, objid); repeated rows are identical copies."""
    return pred.dropDuplicates(["model", "objid"])


def with_prediction(pred: DataFrame, classes: list[str] = CLASSES) -> DataFrame:
    return distinct_scored(pred).withColumn("y_pred", argmax_label(F.col("probability"), classes))


def confusion_counts(labelled: DataFrame, classes: list[str] = CLASSES) -> DataFrame:
    """Counts per (model, y_true, y_pred) over the class grid, zeros included."""
    counts = labelled.groupBy("model", "y_true", "y_pred").agg(F.count(F.lit(1)).alias("n"))
    grid = F.array(*[F.struct(F.lit(a).alias("y_true"), F.lit(b).alias("y_pred")) for a in classes for b in classes])
    cells = labelled.select("model").distinct().select("model", F.explode(grid).alias("_c")).select(
        "model", "_c.y_true", "_c.y_pred")
    return cells.join(counts, ["model", "y_true", "y_pred"], "left").select(
        "model", "y_true", "y_pred", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def per_class_counts(cm: DataFrame, classes: list[str] = CLASSES) -> DataFrame:
    """Support, tp, fp, fn, completeness and reliability per model and class."""
    x = cm.select("model", "y_true", "y_pred", "n", F.explode(class_array(classes)).alias("class"))
    is_t, is_p = F.col("y_true") == F.col("class"), F.col("y_pred") == F.col("class")
    agg = x.groupBy("model", "class").agg(
        F.sum(F.when(is_t, F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(is_t & is_p, F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(is_p & ~is_t, F.col("n")).otherwise(0)).alias("fp"))
    agg = agg.withColumn("fn", F.col("support") - F.col("tp"))
    compl = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    rel = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    return agg.select("model", "class", *[F.col(c).cast("bigint") for c in ("support", "tp", "fp", "fn")],
                      compl.alias("completeness"), rel.alias("reliability"))


def f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2.0 * p * r / (p + r))


def with_f1(pc: DataFrame) -> DataFrame:
    return pc.withColumn("f1", f1(F.col("reliability"), F.col("completeness")))


def summary(pc: DataFrame) -> DataFrame:
    """Accuracy, macro F1 (over classes seen in truth or prediction) and weighted F1."""
    x = with_f1(pc)
    seen = (F.col("support") > 0) | ((F.col("tp") + F.col("fp")) > 0)
    agg = x.groupBy("model").agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("_tp"),
        F.avg(F.when(seen, F.col("f1"))).alias("macro_f1"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"))
    return agg.select("model", F.col("rows").cast("bigint"),
                      F.try_divide(F.col("_tp").cast("double"), F.col("rows")).alias("accuracy"),
                      F.coalesce("macro_f1", F.lit(0.0)).alias("macro_f1"),
                      F.try_divide(F.col("_wf"), F.col("rows")).alias("weighted_f1"))


def report(pc: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support, plus accuracy, macro and weighted rows."""
    x = with_f1(pc).where((F.col("support") > 0) | ((F.col("tp") + F.col("fp")) > 0))
    per_class = x.select("model", F.col("class").alias("label"), F.col("reliability").alias("precision"),
                         F.col("completeness").alias("recall"), "f1", "support")
    tot = x.groupBy("model").agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("tp"),
        F.avg("reliability").alias("mp"), F.avg("completeness").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("reliability") * F.col("support")).alias("wp"),
        F.sum(F.col("completeness") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    rows = F.col("rows").cast("double")
    acc = tot.select("model", F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), (F.col("tp") / rows).alias("f1"),
                     F.col("rows").alias("support"))
    macro = tot.select("model", F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("rows").alias("support"))
    weighted = tot.select("model", F.lit("weighted avg").alias("label"), (F.col("wp") / rows).alias("precision"),
                          (F.col("wr") / rows).alias("recall"), (F.col("wf") / rows).alias("f1"),
                          F.col("rows").alias("support"))
    out = per_class.unionByName(acc).unionByName(macro).unionByName(weighted)
    return out.withColumn("support", F.col("support").cast("bigint"))


def cross_entropy(pred: DataFrame, classes: list[str] = CLASSES, eps: float = 1e-7) -> DataFrame:
    """Mean categorical cross-entropy and accuracy per model."""
    x = with_prediction(pred, classes)
    total = F.aggregate("probability", F.lit(0.0), lambda a, v: a + v)
    normed = F.transform("probability", lambda v: F.least(F.greatest(v / total, F.lit(eps)), F.lit(1.0 - eps)))
    p_true = F.element_at(normed, F.array_position(class_array(classes), F.col("y_true")).cast("int"))
    return x.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-F.log(p_true)).alias("loss"),
        F.avg((F.col("y_pred") == F.col("y_true")).cast("double")).alias("accuracy"))


def ranked_first(df: DataFrame, partition: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First `n` rows per partition in the given order, numbered from 1.

    Spark applies the limit inside each map task before the shuffle, so a
    large partition key sends at most `n` rows per task onward.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def formatted(df: DataFrame, metric_cols: list[str], pct_cols: list[str] = (), digits: int = 3,
              pct_digits: int = 1) -> DataFrame:
    """Report view: metrics as text with `digits` decimals, percentages with `pct_digits`.

    Rounds half to even on the way, like Python's formatting; the
    operators themselves always return doubles.
    """
    out = df
    for c in metric_cols:
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.format_string(f"%.{digits}f", F.bround(F.col(c), digits))))
    for c in pct_cols:
        out = out.withColumn(c, F.format_string(f"%.{pct_digits}f%%", F.bround(F.col(c), pct_digits)))
    return out
