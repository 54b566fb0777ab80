"""Model comparison jobs over the table of held-out predictions."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skysift.operators import evaluation as ev
from skysift.operators import training_log as tl
from skysift.session import new_output_path
from skysift.sources.catalog import write_csv
from skysift.sources.tables import read_table

log = logging.getLogger("skysift")

# Listing order of the models; others follow by name.
MODEL_ORDER = ["MLP", "CNN", "Hybrid"]

# Kinds of error shown first when picking representative errors, as
# (true class, predicted class), most interesting first.
ERROR_PRIORITY = [
    ("Spiral", "Elliptical"),
    ("Irregular", "Elliptical"),
    ("Irregular", "Spiral"),
    ("Spiral", "Irregular"),
    ("Elliptical", "Spiral"),
    ("Elliptical", "Irregular"),
]


#: Properties by which errors are looked at, and how many bins each unit of them has.
PROPERTY_BINS = {"r": 2, "petroR50_r": 2, "expAB_r": 10}


def _pred(spark, folder):
    return read_table(spark, folder, "predictions")


def argmax_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of each distinct scored row."""
    return ev.with_prediction(_pred(spark, folder)).select("model", "objid", "y_true", "y_pred")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by true and predicted class per model, empty cells included."""
    return ev.confusion_counts(ev.with_prediction(_pred(spark, folder)))


def _per_class(spark, folder):
    return ev.per_class_counts(confusion_matrix(spark, folder))


def completeness_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Support, completeness (recall) and reliability (precision) per model and class."""
    return _per_class(spark, folder).select("model", "class", "support", "tp", "fp", "fn",
                                            "completeness", "reliability")


def summary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, macro F1 and support-weighted F1 per model."""
    return ev.summary(_per_class(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with summary rows, per model."""
    return ev.report(_per_class(spark, folder))


def cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean categorical cross-entropy and accuracy per model."""
    return ev.cross_entropy(_pred(spark, folder))


def model_comparison_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per model and class: support, completeness, reliability and F1."""
    return ev.with_f1(_per_class(spark, folder)).select(
        "model", "class", "support", "completeness", "reliability", "f1")


def model_comparison_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per model: accuracy, F1 scores and per-class completeness and reliability."""
    long = _per_class(spark, folder)
    wide = long.groupBy("model").pivot("class", list(ev.CLASSES)).agg(
        F.first("completeness").alias("completeness"), F.first("reliability").alias("reliability"))
    return ev.summary(long).join(wide, "model")


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The model comparison as a finished table: one row per model, every metric as text with three decimals.

    The table is also written as one CSV file with a header row, models in
    their listing order.
    """
    wide = model_comparison_wide(spark, folder).withColumnsRenamed({"macro_f1": "f1_macro", "weighted_f1": "f1_weighted"})
    wide = wide.withColumnsRenamed({f"{c}_{long}": f"{short}_{c.lower()}" for c in ev.CLASSES
                                    for long, short in (("completeness", "compl"), ("reliability", "reliab"))})
    metrics = ["accuracy", "f1_macro", "f1_weighted", *[f"{kind}_{c.lower()}" for c in ev.CLASSES for kind in ("compl", "reliab")]]
    # One row for each model.
    table = ev.formatted(wide, metrics).repartition(1).sortWithinPartitions(_model_rank(), "model").select("model", *metrics)
    path = new_output_path(spark, "metrics_report")
    write_csv(table, path)
    log.info("model comparison written to %s", path)
    return spark.read.option("header", True).schema(table.schema).csv(path)


def errors_by_property(spark: SparkSession, folder: str) -> DataFrame:
    """How each true class is predicted as galaxies get fainter (r), larger (petroR50_r) or rounder (expAB_r).

    Each property has its own bins, of half a magnitude, half an arcsecond and
    a tenth. `share` is taken over the rows of one model, bin and true class. A
    missing or infinite value leaves a row out for that property alone.
    """
    scored = ev.with_prediction(_pred(spark, folder)).select("model", "objid", "y_true", "y_pred")
    photo = read_table(spark, folder, "photo_obj").select("objid", *PROPERTY_BINS)
    cells = F.array(*[F.struct(F.lit(name).alias("property"), (F.col(name) * per_unit).alias("at"))
                      for name, per_unit in PROPERTY_BINS.items()])
    counts = scored.join(photo, "objid").select("model", "y_true", "y_pred", F.inline(cells)).where(
        F.abs("at") < float("inf")).groupBy("model", "property", F.floor("at").alias("bin"), "y_true", "y_pred").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("model", "property", "bin", "y_true")))


def shared_test_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Models compared two by two on the objects that both scored.

    Held-out sets differ, so a model's plain accuracy also reflects which
    objects it happened to get. Per pair: how many objects both scored, how
    many of them both, one or neither got right, and both accuracies there.
    Pairs without a shared object have zeros and NULL accuracies.
    """
    rows = argmax_labels(spark, folder).select("model", "objid", (F.col("y_pred") == F.col("y_true")).alias("right"))
    # One row for each model.
    models = [r["model"] for r in rows.select("model").distinct().orderBy(_model_rank(), "model").collect()]
    verdicts = rows.groupBy("objid").agg(*[F.max(F.when(F.col("model") == m, F.col("right"))).alias(f"m{i}")
                                           for i, m in enumerate(models)] or [F.lit(None)])
    pairs = list(itertools.combinations(range(len(models)), 2))
    names = ["both_right", "only_a_right", "only_b_right", "both_wrong"]

    def count(a: int, b: int, kind: int) -> F.Column:
        first, second = (F.col(f"m{i}") if wanted else ~F.col(f"m{i}") for i, wanted in ((a, kind in (0, 1)), (b, kind in (0, 2))))
        return F.count_if(first & second).alias(names[kind])

    cells = [F.struct(F.lit(models[a]).alias("model_a"), F.lit(models[b]).alias("model_b"), *[count(a, b, k) for k in range(4)])
             for a, b in pairs]
    if not cells:
        cells = [F.struct(*[F.lit(None).cast("string").alias(m) for m in ("model_a", "model_b")], *[F.count("objid").alias(n) for n in names])]
    counted = verdicts.agg(F.array(*cells).alias("cells")).select(F.inline("cells")).where("model_a is not null")
    counted = counted.withColumn("n", sum((F.col(name) for name in names[1:]), F.col(names[0])))
    return counted.select("model_a", "model_b", "n", *names,
                          F.try_divide(F.col("both_right") + F.col("only_a_right"), F.col("n")).alias("accuracy_a"),
                          F.try_divide(F.col("both_right") + F.col("only_b_right"), F.col("n")).alias("accuracy_b"))


def _model_rank() -> F.Column:
    order = F.array(*[F.lit(m) for m in MODEL_ORDER])
    pos = F.array_position(order, F.col("model"))
    return F.when(pos > 0, pos).otherwise(F.lit(len(MODEL_ORDER) + 1))


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Best model by accuracy and by macro F1; the first listed wins a tie."""
    s = summary_metrics(spark, folder)
    long = s.select("model", F.explode(F.array(
        F.struct(F.lit("accuracy").alias("criterion"), F.col("accuracy").alias("value")),
        F.struct(F.lit("macro_f1").alias("criterion"), F.col("macro_f1").alias("value")))).alias("_c")
    ).select("model", "_c.criterion", "_c.value")
    # One row per model and criterion: a handful of rows.
    ranked = ev.ranked_first(long, ["criterion"], [F.desc("value"), _model_rank(), F.col("model")], 1)
    return ranked.select("criterion", "model", "value")


def misclassified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct scored rows whose predicted class is not the true class."""
    x = ev.with_prediction(_pred(spark, folder))
    return x.where(F.col("y_pred") != F.col("y_true")).select("model", "objid", "y_true", "y_pred", "probability")


def error_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of error per model, counted and ranked from most frequent."""
    errors = misclassified_rows(spark, folder).groupBy("model", "y_true", "y_pred").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("model").orderBy(F.desc("n"), "y_true", "y_pred")
    return errors.select("model", F.row_number().over(w).alias("rank"), "y_true", "y_pred", "n")


def error_examples(spark: SparkSession, folder: str, model: str = "Hybrid", n: int = 3) -> DataFrame:
    """First error (smallest objid) of the first `n` non-empty kinds in the priority list.

    When no listed kind occurs but errors exist, the smallest-objid error
    is returned with a NULL priority.
    """
    errors = misclassified_rows(spark, folder).where(F.col("model") == model)
    kinds = errors.groupBy("y_true", "y_pred").agg(F.min("objid").alias("objid"))
    prio = F.array(*[F.struct(F.lit(i + 1).alias("p"), F.lit(a).alias("t"), F.lit(b).alias("q"))
                     for i, (a, b) in enumerate(ERROR_PRIORITY)])
    match = F.filter(prio, lambda s: (s["t"] == F.col("y_true")) & (s["q"] == F.col("y_pred")))
    kinds = kinds.withColumn("priority", F.element_at(match, 1)["p"])
    # At most one row per kind of error: a window over them is small.
    w_all = Window.partitionBy()
    ranked = kinds.withColumn("_any", F.max(F.col("priority").isNotNull().cast("int")).over(w_all)).withColumn(
        "_rn", F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("priority"), "objid")))
    keep = ((F.col("_any") == 1) & F.col("priority").isNotNull() & (F.col("_rn") <= n)) | (
        (F.col("_any") == 0) & (F.col("_rn") == 1))
    return ranked.where(keep).select(F.col("priority").cast("int"), "y_true", "y_pred", "objid")


def first_per_class(spark: SparkSession, folder: str, model: str = "Hybrid", n: int = 3) -> DataFrame:
    """The `n` smallest-objid held-out rows of each true class, for explanation."""
    rows = ev.distinct_scored(_pred(spark, folder).where(F.col("model") == model))
    return ev.ranked_first(rows, ["y_true"], [F.col("objid")], n).select(
        "y_true", F.col("rank").cast("int"), "objid")


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Stop round and best round per logged training run."""
    return tl.early_stopping(read_table(spark, folder, "train_history"))


def plateau_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Step size in effect at each logged round under halve-on-plateau."""
    return tl.plateau_schedule(read_table(spark, folder, "train_history"))


# Reference SQL (DuckDB dialect) stating what the evaluation jobs return,
# over a view named `predictions`. Tests compare the jobs with them.

SCORED_CTE = """
scored AS (
  SELECT model, objid, y_true, probability,
         ['Elliptical', 'Irregular', 'Spiral'][list_position(probability, list_max(probability))] AS y_pred
  FROM (SELECT DISTINCT ON (model, objid) * FROM predictions)),
grid AS (
  SELECT m.model, t.c AS y_true, p.c AS y_pred
  FROM (SELECT DISTINCT model FROM predictions) m,
       (VALUES ('Elliptical'), ('Irregular'), ('Spiral')) t(c),
       (VALUES ('Elliptical'), ('Irregular'), ('Spiral')) p(c)),
cm AS (
  SELECT g.model, g.y_true, g.y_pred, count(s.objid) AS n
  FROM grid g LEFT JOIN scored s USING (model, y_true, y_pred)
  GROUP BY ALL),
pc AS (
  SELECT model, c AS class,
         sum(CASE WHEN y_true = c THEN n ELSE 0 END) AS support,
         sum(CASE WHEN y_true = c AND y_pred = c THEN n ELSE 0 END) AS tp,
         sum(CASE WHEN y_pred = c AND y_true <> c THEN n ELSE 0 END) AS fp
  FROM cm, (VALUES ('Elliptical'), ('Irregular'), ('Spiral')) k(c)
  GROUP BY ALL),
cr AS (
  SELECT model, class, support, tp, fp, support - tp AS fn,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS completeness,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS reliability
  FROM pc),
f AS (
  SELECT *, CASE WHEN completeness + reliability = 0 THEN 0.0
                 ELSE 2 * completeness * reliability / (completeness + reliability) END AS f1
  FROM cr)
"""

ARGMAX_LABELS_SQL = "WITH " + SCORED_CTE + "SELECT model, objid, y_true, y_pred FROM scored"

SHARED_TEST_COMPARISON_SQL = "WITH " + SCORED_CTE + """,
verdicts AS (SELECT model, objid, y_pred = y_true AS hit,
                    coalesce(list_position(['MLP', 'CNN', 'Hybrid'], model), 4) AS place FROM scored),
models AS (SELECT DISTINCT model, place FROM verdicts),
shared AS (SELECT a.model AS ma, b.model AS mb, a.hit AS ha, b.hit AS hb FROM verdicts a JOIN verdicts b USING (objid))
SELECT a.model AS model_a, b.model AS model_b, count(ha) AS n, count(*) FILTER (WHERE ha AND hb) AS both_right,
       count(*) FILTER (WHERE ha AND NOT hb) AS only_a_right, count(*) FILTER (WHERE hb AND NOT ha) AS only_b_right,
       count(*) FILTER (WHERE NOT ha AND NOT hb) AS both_wrong,
       avg(ha::INT) AS accuracy_a, avg(hb::INT) AS accuracy_b
FROM models a JOIN models b ON (a.place, a.model) < (b.place, b.model)
LEFT JOIN shared ON ma = a.model AND mb = b.model GROUP BY ALL"""

ERRORS_BY_PROPERTY_SQL = "WITH " + SCORED_CTE + """,
joined AS (SELECT * FROM scored JOIN photo_obj USING (objid)),
points AS (
  SELECT model, 'r' AS property, r * 2 AS place, y_true, y_pred FROM joined
  UNION ALL SELECT model, 'petroR50_r', petroR50_r * 2, y_true, y_pred FROM joined
  UNION ALL SELECT model, 'expAB_r', expAB_r * 10, y_true, y_pred FROM joined)
SELECT *, n / sum(n) OVER (PARTITION BY model, property, bin, y_true) AS share
FROM (SELECT model, property, floor(place)::BIGINT AS bin, y_true, y_pred, count(*) AS n
      FROM points WHERE isfinite(place) GROUP BY ALL)"""

CONFUSION_MATRIX_SQL = "WITH " + SCORED_CTE + "SELECT model, y_true, y_pred, n FROM cm"

COMPLETENESS_RELIABILITY_SQL = "WITH " + SCORED_CTE + """
SELECT model, class, support, tp, fp, fn, completeness, reliability FROM cr"""

SUMMARY_METRICS_SQL = "WITH " + SCORED_CTE + """
SELECT model, sum(support) AS rows, sum(tp) / sum(support) AS accuracy,
       coalesce(avg(f1) FILTER (WHERE support > 0 OR tp + fp > 0), 0.0) AS macro_f1,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM f GROUP BY model"""

MODEL_COMPARISON_LONG_SQL = "WITH " + SCORED_CTE + """
SELECT model, class, support, completeness, reliability, f1 FROM f"""

CLASSIFICATION_REPORT_SQL = "WITH " + SCORED_CTE + """,
seen AS (SELECT * FROM f WHERE support > 0 OR tp + fp > 0)
SELECT model, class AS label, reliability AS precision, completeness AS recall, f1, support FROM seen
UNION ALL
SELECT model, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM seen GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(reliability), avg(completeness), avg(f1), sum(support) FROM seen GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(reliability * support) / sum(support), sum(completeness * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM seen GROUP BY model"""

CROSS_ENTROPY_SQL = "WITH " + SCORED_CTE + """
SELECT model, count(*) AS rows,
       avg(-ln(least(greatest(probability[list_position(['Elliptical', 'Irregular', 'Spiral'], y_true)]
                              / list_sum(probability), 1e-7), 1 - 1e-7))) AS loss,
       avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY model"""

MISCLASSIFIED_ROWS_SQL = "WITH " + SCORED_CTE + """
SELECT model, objid, y_true, y_pred, probability FROM scored WHERE y_pred <> y_true"""

ERROR_RANKING_SQL = "WITH " + SCORED_CTE + """
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY n DESC, y_true, y_pred) AS INTEGER) AS rank,
       y_true, y_pred, n
FROM (SELECT model, y_true, y_pred, count(*) AS n FROM scored WHERE y_pred <> y_true GROUP BY ALL)"""

FIRST_PER_CLASS_SQL = """
SELECT y_true, CAST(rank AS INTEGER) AS rank, objid FROM (
  SELECT y_true, objid, row_number() OVER (PARTITION BY y_true ORDER BY objid) AS rank
  FROM (SELECT DISTINCT ON (model, objid) * FROM predictions) WHERE model = 'Hybrid')
WHERE rank <= 3"""

BEST_MODEL_SQL = "WITH " + SCORED_CTE + """,
s AS (
  SELECT model, sum(tp) / sum(support) AS accuracy,
         coalesce(avg(f1) FILTER (WHERE support > 0 OR tp + fp > 0), 0.0) AS macro_f1
  FROM f GROUP BY model),
l AS (
  SELECT 'accuracy' AS criterion, model, accuracy AS value FROM s
  UNION ALL SELECT 'macro_f1', model, macro_f1 FROM s)
SELECT criterion, model, value FROM l
QUALIFY row_number() OVER (PARTITION BY criterion ORDER BY value DESC,
  CASE model WHEN 'MLP' THEN 1 WHEN 'CNN' THEN 2 WHEN 'Hybrid' THEN 3 ELSE 4 END, model) = 1"""

ERROR_EXAMPLES_SQL = "WITH " + SCORED_CTE + """,
kinds AS (
  SELECT y_true, y_pred, min(objid) AS objid FROM scored
  WHERE model = 'Hybrid' AND y_pred <> y_true GROUP BY ALL),
pri AS (
  SELECT * FROM (VALUES (1, 'Spiral', 'Elliptical'), (2, 'Irregular', 'Elliptical'), (3, 'Irregular', 'Spiral'),
                        (4, 'Spiral', 'Irregular'), (5, 'Elliptical', 'Spiral'), (6, 'Elliptical', 'Irregular'))
         p(priority, y_true, y_pred)),
listed AS (
  SELECT p.priority, k.y_true, k.y_pred, k.objid FROM kinds k JOIN pri p USING (y_true, y_pred)
  ORDER BY p.priority LIMIT 3)
SELECT CAST(priority AS INTEGER) AS priority, y_true, y_pred, objid FROM listed
UNION ALL
SELECT NULL, y_true, y_pred, objid FROM (SELECT * FROM kinds ORDER BY objid LIMIT 1)
WHERE NOT EXISTS (SELECT 1 FROM listed)"""

COMPARE_MODELS_SQL = "WITH " + SCORED_CTE + """,
s AS (
  SELECT model, sum(support) AS rows, sum(tp) / sum(support) AS accuracy,
         coalesce(avg(f1) FILTER (WHERE support > 0 OR tp + fp > 0), 0.0) AS macro_f1,
         sum(f1 * support) / sum(support) AS weighted_f1
  FROM f GROUP BY model)
SELECT s.*,
       max(completeness) FILTER (WHERE class = 'Elliptical') AS Elliptical_completeness,
       max(reliability) FILTER (WHERE class = 'Elliptical') AS Elliptical_reliability,
       max(completeness) FILTER (WHERE class = 'Irregular') AS Irregular_completeness,
       max(reliability) FILTER (WHERE class = 'Irregular') AS Irregular_reliability,
       max(completeness) FILTER (WHERE class = 'Spiral') AS Spiral_completeness,
       max(reliability) FILTER (WHERE class = 'Spiral') AS Spiral_reliability
FROM s JOIN f USING (model)
GROUP BY ALL"""

# Replays of the training-control rules over the latest row of each round.
LATEST_ROUNDS_CTE = """
latest AS (
  SELECT run_id, model, round, val_loss FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, round ORDER BY logged_at DESC) AS rn FROM train_history)
  WHERE rn = 1),
l AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round) AS idx FROM latest)
"""

EARLY_STOPPING_SQL = "WITH RECURSIVE " + LATEST_ROUNDS_CTE + """,
walk AS (
  SELECT run_id, CAST(0 AS BIGINT) AS idx, CAST('inf' AS DOUBLE) AS best, 0 AS wait,
         CAST(NULL AS INTEGER) AS best_round, CAST(NULL AS DOUBLE) AS best_val, CAST(NULL AS INTEGER) AS stop
  FROM (SELECT DISTINCT run_id FROM l)
  UNION ALL
  SELECT run_id, idx,
         CASE WHEN better THEN v ELSE best END,
         CASE WHEN better THEN 0 WHEN live THEN wait + 1 ELSE wait END,
         CASE WHEN better THEN round ELSE best_round END,
         CASE WHEN better THEN v ELSE best_val END,
         CASE WHEN live AND NOT better AND wait + 1 >= patience THEN round ELSE stop END
  FROM (
    SELECT w.run_id, w.idx + 1 AS idx, w.best, w.wait, w.best_round, w.best_val, w.stop, x.round,
           x.val_loss AS v, (w.stop IS NULL AND x.val_loss IS NOT NULL) AS live,
           (w.stop IS NULL AND x.val_loss IS NOT NULL AND NOT isnan(x.val_loss) AND x.val_loss < w.best) AS better,
           CASE WHEN x.model = 'MLP' THEN 10 ELSE 15 END AS patience
    FROM walk w JOIN l x ON x.run_id = w.run_id AND x.idx = w.idx + 1)),
last AS (SELECT run_id, max(round) AS last_round, any_value(model) AS model FROM l GROUP BY run_id),
final AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY idx DESC) = 1)
SELECT f.run_id, t.model, CAST(coalesce(f.stop, t.last_round) AS INTEGER) AS stop_round,
       CAST(f.best_round AS INTEGER) AS best_round, f.best_val AS best_val_loss,
       coalesce(f.stop, t.last_round) < t.last_round AS stopped_early
FROM final f JOIN last t USING (run_id)"""

PLATEAU_SCHEDULE_SQL = "WITH RECURSIVE " + LATEST_ROUNDS_CTE + """,
walk AS (
  SELECT run_id, CAST(0 AS BIGINT) AS idx, CAST(NULL AS INTEGER) AS round, CAST(NULL AS DOUBLE) AS rec_lr,
         CAST(0.001 AS DOUBLE) AS lr, CAST('inf' AS DOUBLE) AS best, 0 AS wait
  FROM (SELECT DISTINCT run_id FROM l)
  UNION ALL
  SELECT run_id, idx, round, lr AS rec_lr,
         CASE WHEN cut THEN greatest(lr * 0.5, 1e-7) ELSE lr END,
         CASE WHEN better THEN v ELSE best END,
         CASE WHEN cut THEN 0 ELSE wait1 END
  FROM (
    SELECT *, known AND wait1 >= patience AND lr > 1e-7 AS cut FROM (
      SELECT *, CASE WHEN better THEN 0 WHEN known THEN wait + 1 ELSE wait END AS wait1 FROM (
        SELECT w.run_id, w.idx + 1 AS idx, x.round, w.lr, w.best, w.wait, x.val_loss AS v,
               x.val_loss IS NOT NULL AS known,
               (x.val_loss IS NOT NULL AND NOT isnan(x.val_loss) AND x.val_loss < w.best - 0.0001) AS better,
               CASE WHEN x.model = 'MLP' THEN 5 ELSE 7 END AS patience
        FROM walk w JOIN l x ON x.run_id = w.run_id AND x.idx = w.idx + 1))))
SELECT run_id, CAST(round AS INTEGER) AS round, rec_lr AS lr FROM walk WHERE idx > 0"""
