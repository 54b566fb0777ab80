"""Explanations: class-activation maps of the image branch and feature deviations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.operators.convnet import FilterBank, block_outputs, maxpool2, normalise
from skysift.operators.mlp import Network
from skysift.schema import IMAGE_TYPE
from skysift.sources.npy import image_arrays, image_struct, in_small_batches


def bilinear_weights(n_in: int, n_out: int) -> np.ndarray:
    """(n_out, n_in) bilinear interpolation weights with half-pixel centres."""
    w = np.zeros((n_out, n_in))
    scale = n_in / n_out
    for o in range(n_out):
        src = (o + 0.5) * scale - 0.5
        src = min(max(src, 0.0), n_in - 1)
        lo = int(np.floor(src))
        hi = min(lo + 1, n_in - 1)
        f = src - lo
        w[o, lo] += 1 - f
        w[o, hi] += f
    return w


def gradcam(image: np.ndarray, tab: np.ndarray | None, bank: FilterBank, net: Network,
            class_idx: int | None = None) -> tuple[np.ndarray, int, float]:
    """Grad-CAM map of the last convolution block for one image.

    The classifier head reads the per-channel means of the last block's
    pooled output. The target is the softmax probability of `class_idx` (the predicted
    class when None). Channel weights are the spatial means of the
    gradient at the last block's rectified activations; the map is
    max(h, 0) / (max(h) + 1e-8) for h = activations . weights. The
    per-image normalisation statistics are held fixed in the backward step.
    """
    x = image[None].astype(np.float64)
    acts = block_outputs(x, bank)
    a = acts[-1]
    pooled = maxpool2(normalise(a))
    feats = pooled.mean(axis=(1, 2))
    inp = np.concatenate([tab[None].astype(np.float64), feats], axis=1) if tab is not None else feats
    probs = net.predict(inp)[0]
    cls = int(np.argmax(probs)) if class_idx is None else class_idx
    g_in = net.input_gradient(inp, np.array([cls]))[0]
    g_feat = g_in[len(tab):] if tab is not None else g_in
    # each head input is a channel mean over the pooled grid
    g_pool = np.broadcast_to(g_feat[None, None, None, :] / (pooled.shape[1] * pooled.shape[2]), pooled.shape)
    n, h, w, c = a.shape
    normed = normalise(a)
    blocks = normed[:, : h // 2 * 2, : w // 2 * 2, :].reshape(n, h // 2, 2, w // 2, 2, c)
    is_max = blocks == blocks.max(axis=(2, 4), keepdims=True)
    g_norm = (is_max * g_pool[:, :, None, :, None, :]).reshape(n, h // 2 * 2, w // 2 * 2, c)
    sd = a.std(axis=(1, 2), keepdims=True) + 1e-5
    g_act = g_norm / sd
    weights = g_act.mean(axis=(1, 2))[0]
    hmap = np.maximum((a[0] * weights).sum(axis=2), 0.0)
    hmap = hmap / (hmap.max() + 1e-8)
    return hmap, cls, float(probs[cls])


def gradcam_frame(rows: DataFrame, bank: FilterBank, net: Network, classes: list[str], size: int = 64) -> DataFrame:
    """Heatmaps (layer size and upsampled to the image size) for rows with image and optional tab.

    They explain the class in the column `explain`, or the predicted one where there is no such column.
    """
    has_tab, chosen = "tab" in rows.columns, "explain" in rows.columns

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            imgs = image_arrays(b.column("image"))
            tabs = b.column("tab").to_pylist() if has_tab else [None] * b.num_rows
            wanted = [classes.index(c) for c in b.column("explain").to_pylist()] if chosen else [None] * b.num_rows
            maps, ups, cls_names, probs = [], [], [], []
            for img, tab, explained in zip(imgs, tabs, wanted):
                hm, cls, p = gradcam(img, None if tab is None else np.asarray(tab), bank, net, explained)
                maps.append(hm[:, :, None].astype(np.float32))
                wy, wx = bilinear_weights(hm.shape[0], size), bilinear_weights(hm.shape[1], size)
                ups.append((wy @ hm @ wx.T)[:, :, None].astype(np.float32))
                cls_names.append(classes[cls]), probs.append(p)
            yield pa.RecordBatch.from_arrays(
                [b.column("objid"), pa.array(cls_names), pa.array(probs, pa.float64()), image_struct(maps),
                 image_struct(ups)], names=["objid", "target_class", "probability", "heatmap", "heatmap_upsampled"])

    ddl = (f"objid bigint, target_class string, probability double, heatmap {IMAGE_TYPE.simpleString()}, "
           f"heatmap_upsampled {IMAGE_TYPE.simpleString()}")
    cols = ["objid", "image"] + (["tab"] if has_tab else []) + (["explain"] if chosen else [])
    return in_small_batches(rows.select(*cols)).mapInArrow(part, ddl)


def top_deviations(df: DataFrame, names: list[str], means: list[float], scales: list[float], n: int = 8
                   ) -> DataFrame:
    """Per row, the `n` features furthest from the fitted means, in units of the scales.

    NULL ones are passed over; ties go by the order of `names`.
    """
    cells = F.array(*[F.struct(F.lit(k).alias("place"), F.lit(name).alias("feature"), F.col("features")[k].cast("double").alias("value"),
                               F.lit(m).alias("train_mean"), F.lit(s).alias("train_std"))
                      for k, (name, m, s) in enumerate(zip(names, means, scales))])
    long = df.select("objid", F.explode(cells).alias("_c")).select("objid", "_c.*").where("value is not null")
    long = long.withColumn("z_score", (F.col("value") - F.col("train_mean")) / F.col("train_std"))
    w = Window.partitionBy("objid").orderBy(F.desc(F.abs("z_score")), "place")
    return long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "objid", "rank", "feature", "z_score", "value", "train_mean", "train_std")
