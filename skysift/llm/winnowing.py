"""Document fingerprints by winnowing, and how alike two of them are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skysift.llm.text import MIX, codepoints, mix

#: Any 47 characters that two texts share give them a common selected hash (GRAM + WINDOW - 1).
GRAM = 16
WINDOW = 32


def gram_hashes(text: str, size: int = GRAM) -> np.ndarray:
    """Hashes of all runs of `size` characters; a shorter, non-empty text is one run.

    A run's hash is the difference of two running sums of characters times
    powers of an odd number, divided by the power at which it begins, so it
    takes the same time at any size.
    """
    points = codepoints(text).astype(np.uint64) + np.uint64(1)
    if not len(points):
        return points
    size = min(size, len(points))
    powers = np.full(len(points), MIX)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(points * powers, out=sums[1:])
    inverse = np.full(len(points) - size + 1, np.uint64(pow(int(MIX), -1, 1 << 64)))
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mix((sums[size:] - sums[:-size]) * inverse)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The selected 32-bit hashes and their positions.

    In every `window` neighbouring hashes the smallest is selected, the
    rightmost of equal ones. A text with fewer hashes is one window.
    """
    hashes = gram_hashes(text, gram) >> np.uint64(32)
    if not len(hashes):
        return hashes.astype(np.uint32), np.empty(0, np.int64)
    positions = np.arange(len(hashes))
    # Smaller means a smaller hash, then a later position.
    order = (hashes << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - positions.astype(np.uint64))
    span, window = 1, min(window, len(order))
    while span < window:
        step = min(span, window - span)
        order = np.minimum(order[:-step], order[step:])
        span += step
    chosen = order[np.flatnonzero(np.append(True, order[1:] != order[:-1]))]
    return (chosen >> np.uint64(32)).astype(np.uint32), np.int64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)


def write_fingerprint(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Sixteen hexadecimal digits for each selection: its hash, then its position."""
    pairs = np.empty((len(hashes), 2), ">u4")
    pairs[:, 0], pairs[:, 1] = hashes, positions
    return pairs.tobytes().hex()


def likeness(first: np.ndarray, second: np.ndarray) -> float:
    """The share of distinct selected hashes that both have (1 for two empty fingerprints)."""
    a, b = set(first.tolist()), set(second.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Adds `fingerprint`, the winnowed selections of each whole text (NULL: as an empty text, whose fingerprint is empty)."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([write_fingerprint(*winnow(text or "")) for text in texts], dtype=object)
    return docs.withColumn("fingerprint", F.pandas_udf(run, "string")("text"))


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Deals documents to tasks in runs of neighbouring ids, each run followed by the first document of the next.

    Rows are ordered by id, then text; NULL ids come first, and after the
    last run comes the first document of all. Returns `run`, `extra` (true
    for the added documents), `doc_id` and `text`, sorted within partitions.
    Only the ids at which runs begin pass through the driver.
    """
    spark = docs.sparkSession
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    cuts = docs.select(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.int64), side="right"))

    runs = docs.select(key.alias("key")).withColumn("run", F.pandas_udf(run_of, "long")("key"))
    heads = {row["run"]: row["key"] for row in runs.groupBy("run").agg(F.min("key").alias("key")).collect()}
    filled = sorted(heads)
    before = {heads[run]: filled[i - 1] for i, run in enumerate(filled)}  # the first follows the last

    def places(ids: pd.Series) -> pd.Series:
        return pd.Series([[(run, False), (before[key], True)] if key in before else [(run, False)]
                          for run, key in zip(run_of(ids).tolist(), ids.tolist())], dtype=object)

    kind = T.ArrayType(T.StructType([T.StructField("run", T.LongType()), T.StructField("extra", T.BooleanType())]))
    placed = (docs.select("doc_id", "text", key.alias("key"))
              .withColumn("place", F.explode(F.pandas_udf(places, kind)("key")))
              .select("place.run", "place.extra", "key", "doc_id", "text"))
    return placed.repartition(parts, "run").sortWithinPartitions("run", "extra", "key", "text").drop("key")


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Shows how fingerprints follow an edit: the last quarter of each text is overwritten from the next document.

    Returns each text's fingerprint, that of its edited form, and the
    likeness of the first to the second and to the next document's.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the row that waits for the one after it, with what is known of it
        for frame in frames:
            out = []
            for part, extra, doc, text in zip(frame["run"], frame["extra"], frame["doc_id"], frame["text"]):
                text = text or ""
                if held and held[0] != part:
                    held = None
                if extra and not held:
                    continue  # an equal first id: the run has had its next document
                hashes, positions = winnow(text)
                if held:
                    _, before, old, old_hashes, old_positions = held
                    quarter = len(old) // 4
                    edited = old[:len(old) - quarter] + text[:quarter]
                    changed = winnow(edited)
                    out.append((before, len(old), hashlib.sha256(edited.encode("utf-8")).hexdigest(),
                                write_fingerprint(old_hashes, old_positions), write_fingerprint(*changed),
                                likeness(old_hashes, changed[0]), likeness(old_hashes, hashes)))
                held = None if extra else (part, doc, text, hashes, positions)
            names = [field.split()[0] for field in RESULT.split(", ")]
            result = pd.DataFrame(out, columns=names)
            result["doc_id"] = result["doc_id"].astype("Int64")
            yield result

    return with_neighbours(docs.select(F.col("doc_id").cast("long"), "text")).mapInPandas(run, RESULT)
