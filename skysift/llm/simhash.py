"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.text import split_by_ids
from skysift.operators.graph import components
from skysift.plans.common import materialize

_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """A 64-bit fingerprint: each bit is the majority of that bit over the hashes of all word shingles.

    A-Z are lower-cased, shingles count as often as they occur, a text with
    fewer words is one shingle, and one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    count = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:count].tolist(), ends[size - 1:].tolist())),
                         "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _BLOCK):
        block = hashes[at:at + _BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def covering_masks(distance: int, bits: int = 64) -> list[int]:
    """Bit masks such that any two values at most `distance` bits apart agree under one of them.

    Bit positions are dealt to the non-zero vectors of `distance` + 1 binary
    digits. For each such vector v, its mask holds the positions whose vector
    has an odd product with v. At most `distance` vectors of differing bits
    never span all the digits, so some v is orthogonal to every one of them.
    """
    vectors = range(1, 1 << (distance + 1))
    deal = list(itertools.islice(itertools.cycle(vectors), bits))
    return [sum(1 << i for i, vector in enumerate(deal) if (vector & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links that connect exactly the fingerprints that chains of steps of at most `distance` bits connect.

    Each distinct `fingerprint` enters one bucket per covering mask. Buckets
    with more than one member are refined without comparing all pairs: two
    members are at most `distance` apart if and only if they meet in a value
    that is at most half as far from either, changing bits outside the mask
    only. All that meet in one value link to the smallest of them, so the work
    grows with the number of members, never with its square.
    """
    if distance % 2:
        raise ValueError("the distance must be even, so that two fingerprints can meet half-way")
    masks = covering_masks(distance)
    free = [[i for i in range(64) if not mask >> i & 1] for mask in masks]
    flips = [[_signed(sum(1 << i for i in chosen)) for n in range(distance // 2 + 1)
              for chosen in itertools.combinations(places, n)] for places in free]
    bucketed = prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(
        F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))) for mask in masks])).alias("mask", "bucket"))
    shared = bucketed.groupBy("mask", "bucket").agg(F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other"))
    members = bucketed.join(shared.filter("one != other").select("mask", "bucket"), ["mask", "bucket"])
    choices = F.element_at(F.array(*[F.array(*map(F.lit, f)) for f in flips]), F.col("mask") + 1)
    met = members.select("fingerprint", F.explode(choices).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meeting")).distinct()
    least = met.groupBy("meeting").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("last"))
    return met.join(least.filter("b != last"), "meeting").filter("fingerprint != b").select(
        F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Documents whose fingerprints differ in at most `distance` bits are linked.
    Returns `doc_id`, `fingerprint` (as a signed 64-bit integer) and
    `component_id`, the smallest id that links lead to. A NULL text counts as
    empty; texts without words are linked to each other. Repeated rows keep
    their own rows; a NULL id never names a group unless all its ids are NULL.
    """
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle) for text in texts], pa.int64())

    prints = materialize(docs.sparkSession, docs.select("doc_id", F.arrow_udf(run, "long")("text").alias("fingerprint")),
                         "fingerprints")
    groups = components(near_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    named = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
             .join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.select("fingerprint", "component").join(first, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """`docs` with one document, that of smallest id, of each near-duplicate group.

    Documents without an id are kept, since no group can name them. Repeated
    rows of equal id and text count once; an id that different texts share
    stays if it names any group.
    """
    groups = near_duplicates(docs, shingle, distance).groupBy("doc_id").agg(
        F.every(F.col("doc_id") != F.col("component_id")).alias("gone"), F.count("*").alias("rows"))
    touched = materialize(docs.sparkSession, groups.filter("gone or rows > 1"), "near-duplicates")
    within, beyond = split_by_ids(docs, touched)
    kept = within.join(touched.filter("gone").select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(*docs.columns).union(beyond)
