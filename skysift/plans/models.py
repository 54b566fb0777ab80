"""Training, scoring and explanation jobs for the three classifiers.

All three share one recipe: a reproducible stratified split, preparation
of the training rows (scaling, class weights or SMOTE, augmentation),
round-by-round training with early stopping, and predictions for the
held-out test objects. Models are stored under the shared folder so
they can score new rows without retraining.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skysift.operators import evaluation as ev
from skysift.operators import sampling as sm
from skysift.operators.augment import augment
from skysift.operators.convnet import feature_frame, learn_bank
from skysift.operators.explain import gradcam_frame, top_deviations
from skysift.operators.features import apply_scaler, feature_array, fit_scaler, scaler_values, with_colours
from skysift.operators.images import preprocess_images
from skysift.operators.mlp import fit, predict_frame
from skysift.operators.smote import smote
from skysift.plans.catalog import match_and_label, stored_targets
from skysift.plans.cleaning import build_feature_table
from skysift.plans.common import materialize
from skysift.plans.evaluation import error_examples, misclassified_rows
from skysift.plans.images import align, object_labels, preprocess_image_set
from skysift.plans.training_sets import feature_units
from skysift.schema import CLASSES, FEATURES, UNCERTAIN
from skysift.session import new_output_path, shared_dir
from skysift.sources.model_store import latest_model, load_model, save_model, save_rows
from skysift.sources.npy import named_files, read_image_files
from skysift.sources.tables import read_table

log = logging.getLogger("skysift")

HISTORY_DDL = "model string, round int, loss double, accuracy double, val_loss double, val_accuracy double"
#: Filters of each convolution block of the image models; the fourth sees 8 x 8 places of a 64 x 64 image.
CONV_CHANNELS = (16, 32, 32, 64)


def _class_index() -> F.Column:
    """Alphabetical class index; a label outside the model's classes is an error."""
    pos = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col("morph_class"))
    unseen = F.raise_error(F.concat(F.lit("label not among the model classes: "), F.col("morph_class")))
    return F.when(pos == 0, unseen.cast("bigint")).otherwise(pos - 1).cast("int")


def _history_frame(spark: SparkSession, model: str, history: list[dict]) -> DataFrame:
    rows = [(model, h["round"], float(h["loss"]), float(h["accuracy"]),
             None if h["val_loss"] is None else float(h["val_loss"]),
             None if h["val_accuracy"] is None else float(h["val_accuracy"])) for h in history]
    return spark.createDataFrame(rows, HISTORY_DDL)


def _log_test_results(predictions: DataFrame) -> None:
    """Report accuracy, F1 and the per-class report of held-out predictions."""
    counts = ev.per_class_counts(ev.confusion_counts(predictions))
    for row in ev.formatted(ev.summary(counts), ["accuracy", "macro_f1", "weighted_f1"]).collect():
        log.info("%s on %s test objects: accuracy %s, macro F1 %s, weighted F1 %s", *row[:5])
    for row in ev.formatted(ev.report(counts), ["precision", "recall", "f1"]).collect():
        log.info("%s %s: precision %s, recall %s, F1 %s, support %s", *row)


def _first_per_objid(df: DataFrame) -> DataFrame:
    """One feature row per objid: the smallest features array."""
    first = df.groupBy("objid").agg(F.min(F.struct("features", "morph_class")).alias("_f"))
    return first.select("objid", F.col("_f.morph_class").alias("morph_class"), F.col("_f.features").alias("features"))


# ---------------------------------------------------------------- tabular

def train_tabular(spark: SparkSession, folder: str) -> dict:
    """Class-weighted MLP on the 15 features; returns predictions, history and model path."""
    ft = build_feature_table(spark, folder)
    split = sm.stratified_split(feature_units(ft))
    rows = ft.join(split.select("objid", "split"), "objid")
    means, scales = scaler_values(fit_scaler(rows.where(F.col("split") == "train")))
    weights = sm.class_weights(split.where(F.col("split") == "train")).select("morph_class", "weight")
    scaled = apply_scaler(rows, means, scales, out_col="x")
    # class weights: one row per class
    data = scaled.where(F.col("split") != "test").join(F.broadcast(weights), "morph_class", "left").select(
        "x", _class_index().alias("y"),
        F.when(F.col("split") == "train", F.coalesce("weight", F.lit(1.0))).otherwise(1.0).alias("sw"),
        (F.col("split") == "train").alias("is_train"))
    # In random order, as each task trains on its rows batch by batch.
    data = materialize(spark, data.orderBy(F.rand(42)), "tabular_training_rows").persist()
    result = fit(data, [len(FEATURES), 256, 128, 64, len(CLASSES)], patience=10, plateau_patience=5)
    data.unpersist()
    path = new_output_path(spark, "tabular_model")
    save_model(spark, path, "tabular", result.network, CLASSES, (means, scales), trained_on=folder)
    test = apply_scaler(_first_per_objid(rows.where(F.col("split") == "test").drop("split")), means, scales,
                        out_col="x")
    save_rows(test.select("objid", "morph_class", "features"), path, "test_rows")
    preds = predict_frame(test, result.network, "x", ["objid", "morph_class"], CLASSES).select(
        F.lit("MLP").alias("model"), "objid", F.col("morph_class").alias("y_true"), "probability", "y_pred")
    preds = materialize(spark, preds, "tabular_predictions")
    _log_test_results(preds)
    history = _history_frame(spark, "MLP", result.history)
    save_rows(history, path, "history")
    log.info("tabular model stored at %s; best round %s", path, result.best_round)
    return {"predictions": preds, "history": history, "path": path}


def train_tabular_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the class-weighted tabular classifier on held-out test objects."""
    return train_tabular(spark, folder)["predictions"]


def fit_with_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round training and validation loss and accuracy of the tabular classifier."""
    return train_tabular(spark, folder)["history"]


def score_with_model(spark: SparkSession, path: str, rows: DataFrame, keep: tuple[str, ...] = ("objid",)) -> DataFrame:
    """Scores rows with a stored model: the columns in `keep`, class probabilities and the predicted class.

    A tabular model reads `features`; an image model reads `image`; a
    fusion model reads both. Features are scaled with the stored scaler
    and images turned into features with the stored filters, so nothing
    is refitted.
    """
    model = load_model(spark, path)
    net, classes, bank = model["network"], model["classes"], model["bank"]
    x = rows
    if model["scaler"] is not None and "features" in rows.columns:
        means, scales = model["scaler"]
        x = apply_scaler(x, means, scales, out_col="tab")
    if bank is None:
        return predict_frame(x, net, "tab", list(keep), classes)
    f = feature_frame(x, bank, [*keep, "tab"] if model["kind"] == "Hybrid" else list(keep), pooled=True)
    f = f.withColumn("x", F.concat("tab", "conv") if model["kind"] == "Hybrid" else F.col("conv"))
    return predict_frame(f, net, "x", list(keep), classes)


def _tabular_model(spark: SparkSession, folder: str) -> str:
    """The newest stored tabular model that learned from `folder`; only where there is none, one is trained."""
    return latest_model(spark, f"{shared_dir(spark)}/skysift/tabular_model", folder) or train_tabular(spark, folder)["path"]


def score_catalog(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every feature row scored by a stored tabular model, without retraining.

    `model` is the path of the model; by default it is the newest one that
    learned from `folder`. Only where none is stored yet is one trained.
    """
    path = model or _tabular_model(spark, folder)
    return score_with_model(spark, path, build_feature_table(spark, folder)).select("objid", "probability", "y_pred")


def classify_unlabelled_targets(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """A predicted class for every survey target that the votes leave without a confident label.

    Each target's features come from its own row and are scored by a stored
    tabular model (see `score_catalog`). A row that lacks a feature stays,
    without a prediction. The result is written to storage.
    """
    path = model or _tabular_model(spark, folder)
    targets = stored_targets(spark, folder)
    labelled = match_and_label(targets, read_table(spark, folder, "zoo_votes"), ["objid"]).where(
        F.col("morph_class") != UNCERTAIN).select("objid").distinct()
    rows = with_colours(targets.join(labelled, "objid", "left_anti")).select("objid", "redshift", feature_array().alias("features"))
    lacking = F.exists("features", F.isnull)
    obs = Observation("unlabelled")
    rows = materialize(spark, rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(lacking).alias("lacking")), "unlabelled_rows")
    scored = score_with_model(spark, path, rows.where(~lacking), ("objid", "redshift"))
    unscored = rows.where(lacking).select("objid", "redshift", F.lit(None).cast("array<double>").alias("probability"),
                                          F.lit(None).cast("string").alias("y_pred"))
    log.info("targets without a confident label: %s, of which %s lack a feature", obs.get["rows"], obs.get["lacking"])
    return materialize(spark, scored.union(unscored), "classified_targets")


# ---------------------------------------------------------------- images

def labelled_image_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One preprocessed image per labelled object (smallest path), with its label."""
    images = preprocess_image_set(spark, folder)
    first = images.groupBy("objid").agg(F.min_by("image", "path").alias("image"))
    return _three_channels(first).join(object_labels(spark, folder), "objid")


def _three_channels(df: DataFrame) -> DataFrame:
    """Images with their first three channels; those an image lacks are zero."""
    image, have = F.col("image"), F.col("image.channels")
    size = image["height"] * image["width"] * 3
    data = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.when(i % 3 < have, F.element_at(
        image["data"], (F.floor(i / 3) * have + i % 3 + 1).cast("int"))).otherwise(F.lit(0.0).cast("float")))
    fitted = F.struct(image["height"].alias("height"), image["width"].alias("width"), F.lit(3).alias("channels"),
                      data.alias("data"))
    return df.withColumn("image", F.when(have == 3, image).otherwise(fitted))


def _image_vec(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", F.col("image.data"))


def _new_id() -> F.Column:
    """The object's id, or for a new row an id made from its parent and number."""
    return F.coalesce("objid", F.xxhash64("parent_a", "draw"))


def _with_augmented(balanced: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Balanced training images and one augmented copy of each, which keeps the columns in `carry`."""
    copies = augment(balanced, carry=carry)
    return balanced.unionByName(copies.select("objid", *carry, "image"))


def _vec_image(df: DataFrame, h: int = 64, w: int = 64, c: int = 3, offset: int = 0) -> F.Column:
    data = F.slice("vec", offset + 1, h * w * c)
    return F.struct(F.lit(h).alias("height"), F.lit(w).alias("width"), F.lit(c).alias("channels"), data.alias("data"))


def _train_on_conv(spark: SparkSession, model: str, train_imgs: DataFrame, val: DataFrame, test: DataFrame,
                   tab_dims: int, folder: str, patience: int = 15, plateau: int = 7,
                   scaler: tuple[list[float], list[float]] | None = None) -> dict:
    """Learn filters on training images, turn all images into features and fit the head.

    Each input has objid, morph_class, image and (for fusion) tab.
    """
    bank = learn_bank(train_imgs, CONV_CHANNELS)
    cols = ["objid", "morph_class", "tab"] if tab_dims else ["objid", "morph_class"]

    def feats(df):
        f = feature_frame(df, bank, cols, pooled=True)
        x = F.concat(F.col("tab"), F.col("conv")) if tab_dims else F.col("conv")
        return f.withColumn("x", x)

    data = feats(train_imgs).select("x", _class_index().alias("y"), F.lit(1.0).alias("sw"),
                                    F.lit(True).alias("is_train")).unionByName(
        feats(val).select("x", _class_index().alias("y"), F.lit(1.0).alias("sw"), F.lit(False).alias("is_train")))
    # In random order, as each task trains on its rows batch by batch.
    data = materialize(spark, data.orderBy(F.rand(42)), f"{model.lower()}_training_rows").persist()
    first = data.select("x").first()
    if first is None:
        raise ValueError(f"no training rows for the {model} model")
    dims = len(first["x"])
    result = fit(data, [dims, 128, 64, len(CLASSES)], patience=patience, plateau_patience=plateau)
    data.unpersist()
    path = new_output_path(spark, f"{model.lower()}_model")
    save_model(spark, path, model, result.network, CLASSES, scaler, bank, folder)
    test_f = feats(test)
    preds = predict_frame(test_f, result.network, "x", ["objid", "morph_class"], CLASSES).select(
        F.lit(model).alias("model"), "objid", F.col("morph_class").alias("y_true"), "probability", "y_pred")
    preds = materialize(spark, preds, f"{model.lower()}_predictions")
    history = _history_frame(spark, model, result.history)
    save_rows(history, path, "history")
    save_rows(test.drop("tab"), path, "test_rows")
    _log_test_results(preds)
    return {"predictions": preds, "history": history, "path": path, "bank": bank, "network": result.network}


def train_image(spark: SparkSession, folder: str) -> dict:
    rows = labelled_image_rows(spark, folder)
    split = sm.stratified_split(rows.select("objid", "morph_class"))
    rows = materialize(spark, rows.join(split.select("objid", "split"), "objid"), "image_rows")
    train = rows.where(F.col("split") == "train")
    balanced = smote(_image_vec(train).select("objid", "morph_class", "vec"), clip_from=0)
    balanced = materialize(spark, balanced.select(
        _new_id().alias("objid"), "morph_class", _vec_image(balanced).alias("image")), "balanced_images")
    train_imgs = _with_augmented(balanced, ("morph_class",))
    val = rows.where(F.col("split") == "val").select("objid", "morph_class", "image")
    test = rows.where(F.col("split") == "test").select("objid", "morph_class", "image")
    return _train_on_conv(spark, "CNN", train_imgs, val, test, 0, folder)


def train_image_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the image classifier (balanced, augmented cutouts) on test objects."""
    return train_image(spark, folder)["predictions"]


def train_fusion(spark: SparkSession, folder: str) -> dict:
    aligned = _three_channels(align(build_feature_table(spark, folder), preprocess_image_set(spark, folder)))
    split = sm.stratified_split(aligned.select("objid", "morph_class"))
    rows = materialize(spark, aligned.join(split.select("objid", "split"), "objid"), "fusion_rows")
    means, scales = scaler_values(fit_scaler(rows.where(F.col("split") == "train")))
    scaled = apply_scaler(rows, means, scales, out_col="tab")
    train = scaled.where(F.col("split") == "train").withColumn("vec", F.concat(
        F.col("tab"), F.col("image.data")))
    balanced = smote(train.select("objid", "morph_class", "vec"), clip_from=len(FEATURES))
    balanced = materialize(spark, balanced.select(
        _new_id().alias("objid"), "morph_class", F.slice("vec", 1, len(FEATURES)).alias("tab"),
        _vec_image(balanced, offset=len(FEATURES)).alias("image")), "balanced_rows")
    train_imgs = _with_augmented(balanced, ("morph_class", "tab"))
    val = scaled.where(F.col("split") == "val").select("objid", "morph_class", "tab", "image")
    test = scaled.where(F.col("split") == "test").select("objid", "morph_class", "features", "tab", "image")
    out = _train_on_conv(spark, "Hybrid", train_imgs, val, test, len(FEATURES), folder, scaler=(means, scales))
    out["test_rows"] = test
    return out


def train_fusion_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the late-fusion classifier (features and images) on test objects."""
    return train_fusion(spark, folder)["predictions"]


# ---------------------------------------------------------------- balancing

def smote_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Training features, scaled on themselves, balanced by SMOTE."""
    ft = build_feature_table(spark, folder)
    split = sm.stratified_split(feature_units(ft))
    train = _first_per_objid(ft).join(split.where(F.col("split") == "train").select("objid"), "objid")
    means, scales = scaler_values(fit_scaler(train))
    scaled = apply_scaler(train, means, scales, out_col="vec")
    out = smote(scaled.select("objid", "morph_class", "vec"))
    return out.select("objid", "morph_class", F.col("vec").alias("features"), "is_synthetic", "parent_a", "parent_b")


def smote_multimodal(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows balanced over scaled features and pixels together; pixels clipped to [0, 1]."""
    aligned = _three_channels(align(build_feature_table(spark, folder), preprocess_image_set(spark, folder)))
    split = sm.stratified_split(aligned.select("objid", "morph_class"))
    train = aligned.join(split.where(F.col("split") == "train").select("objid"), "objid")
    means, scales = scaler_values(fit_scaler(train))
    scaled = apply_scaler(train, means, scales, out_col="tab")
    vec = scaled.select("objid", "morph_class", F.concat("tab", F.col("image.data")).alias("vec"))
    out = smote(vec, clip_from=len(FEATURES))
    return out.select("objid", "morph_class", F.slice("vec", 1, len(FEATURES)).alias("features"),
                      _vec_image(out, offset=len(FEATURES)).alias("image"), "is_synthetic", "parent_a", "parent_b")


# ---------------------------------------------------------------- image features

def conv_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened convolutional features of every preprocessed image."""
    images = preprocess_image_set(spark, folder)
    bank = learn_bank(images)
    return feature_frame(images, bank, ["path", "objid"], out_col="features")


def augment_images(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly rotated, zoomed and flipped copies of the training images only."""
    rows = labelled_image_rows(spark, folder)
    split = sm.stratified_split(rows.select("objid", "morph_class"))
    train = rows.join(split.where(F.col("split") == "train").select("objid"), "objid")
    return augment(train.select("objid", "image"))


# ---------------------------------------------------------------- explanations

def gradcam_maps(spark: SparkSession, folder: str, per_class: int = 3) -> DataFrame:
    """Class-activation heatmaps of the fusion model for the first test rows of each class."""
    trained = train_fusion(spark, folder)
    chosen = ev.ranked_first(trained["predictions"], ["y_true"], [F.col("objid")], per_class).select("objid")
    rows = trained["test_rows"].join(chosen, "objid")
    return gradcam_frame(rows, trained["bank"], trained["network"], CLASSES)


def gradcam_image_maps(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Which image regions misled the image classifier: a heatmap for each galaxy that it got wrong.

    Every misclassified object with a readable three-channel image in either
    image store has a row. The map explains the class that was predicted
    wrongly. `model` is the path of an image model; by default it is the
    newest that learned from `folder`, and only where none is stored is one
    trained. So the same maps come out again.
    """
    path = (model or latest_model(spark, f"{shared_dir(spark)}/skysift/cnn_model", folder) or train_image(spark, folder)["path"])
    stored = load_model(spark, path)
    wrong = misclassified_rows(spark, folder).where(F.col("model") == "CNN").select("objid", "y_true", F.col("y_pred").alias("explain"))
    files = [named_files(read_table(spark, folder, name), "content") for name in ("image_files", "cutout_archive")]
    wanted = files[0].union(files[1]).join(wrong.select("objid").distinct(), "objid", "left_semi").select("path", "content")
    images = read_image_files(wanted).where("status = 'ok' and image.channels = 3")
    first = images.groupBy("objid").agg(F.min_by(F.struct("path", "status", "image"), "path").alias("i")).select("objid", "i.*")
    rows = materialize(spark, preprocess_images(first).select("objid", "image").join(wrong, "objid"), "misleading_images")
    maps = gradcam_frame(rows, stored["bank"], stored["network"], stored["classes"])
    return maps.join(wrong, "objid").select("objid", "y_true", F.col("explain").alias("explained_class"), F.col("heatmap.data").alias("map"),
                                            F.col("heatmap_upsampled.data").alias("heatmap"))


def survey_feature_rows(spark: SparkSession, folder: str, objids: DataFrame) -> DataFrame:
    """The 15 features of chosen survey objects from their photometry and first spectrum.

    A missing value, or one from a spectrum that the object lacks, is NULL;
    values that stand for missing ones, such as -9999, are kept.
    """
    photo = read_table(spark, folder, "photo_obj").join(objids.select("objid").distinct(), "objid")
    first = read_table(spark, folder, "spec_obj").groupBy("bestobjid").agg(F.min_by(F.struct(
        F.col("z").alias("redshift"), "velDisp"), "specobjid").alias("_s"))
    rows = photo.join(first, photo["objid"] == first["bestobjid"], "left").select("*", "_s.redshift", "_s.velDisp")
    return with_colours(rows).select("objid", feature_array("double").alias("features"))


def top_deviating_features(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """For the chosen misclassified objects, the features furthest from the training mean.

    Chosen objects are the representative fusion-model errors. Their 15
    features come from the survey tables (the scored objects are survey
    objects); deviations are z-scores against the scaler fitted on the
    training split of the feature table, with sign, unscaled value and the
    mean and deviation that it is measured by.
    """
    ft = build_feature_table(spark, folder)
    split = sm.stratified_split(feature_units(ft))
    train = ft.join(split.where(F.col("split") == "train").select("objid"), "objid")
    means, scales = scaler_values(fit_scaler(train))
    rows = survey_feature_rows(spark, folder, error_examples(spark, folder))
    return top_deviations(rows, FEATURES, means, scales, n)
