"""Documents whose sets of word shingles overlap almost wholly, and the groups that such links form."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.spread import lookup
from skysift.llm.text import hash_words, mix, shingle_hashes, split_by_ids
from skysift.operators.graph import components
from skysift.plans.common import materialize

#: Sets on either side of a tile, about.
TILE = 512


def shingle_set(text: str | None, shingle: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    A-Z are lower-cased. A text with fewer words is one shingle, and one
    without words, or NULL, has none.
    """
    words = hash_words((text or "").encode("utf-8", "replace").lower().split())
    return np.unique(shingle_hashes(words, min(shingle, len(words)))) if len(words) else words


@lru_cache(maxsize=8)
def size_bands(percent: int) -> np.ndarray:
    """Smallest set size of each band; sets that can link lie in one band or in neighbouring ones."""
    edges = [1, 2]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // percent + 1))
    return np.array(edges)


@lru_cache(maxsize=4096)
def parts_of_band(band: int, percent: int) -> tuple[int, int]:
    """The parts that sets are split into for links whose smaller set lies in a band, and how many of them may be empty.

    The smaller of two linked sets has at most d shingles more or less than
    the other. Of d + 1 + e parts, e + 1 are equal in both.
    """
    least, most = size_bands(percent)[band:band + 2].tolist()
    apart = (most - 1) * (100 - percent) // percent
    empty = 0
    for _ in range(30):
        empty = round(2 * (apart + 1 + empty) * math.exp(-least / (apart + 1 + empty)))
    return (apart + 1 + empty, empty) if apart else (0, 0)


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two different sets that link have at least one in common.

    Hash ranges split a set into parts. There are more parts than linked sets
    can have different ones (see `parts_of_band`), and a key names the band,
    the part and what it holds. Each set has keys for its own band and for the
    one below, where a smaller partner may lie. A part without shingles says
    nothing and gets no key; a set with too many such parts is split anew by
    other hashes. Whichever of two linked sets needs fewer splits shares a
    part that is not empty with the other.
    """
    own = int(np.searchsorted(size_bands(percent), len(hashes), "right")) - 1
    keys = []
    for band in range(max(0, own - 1), own + 1):
        parts, empty = parts_of_band(band, percent)
        ranked, turn = hashes, np.uint64(0)
        bounds = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
        while parts:
            starts = np.searchsorted(ranked, bounds)
            full = np.flatnonzero(np.diff(np.append(starts, len(ranked))))
            sums = np.add.reduceat(mix(ranked), starts[full])
            keys.append(mix(sums + mix(full.astype(np.uint64) + mix(np.array([turn * np.uint64(1 << 32) + np.uint64(band)])))))
            if parts - len(full) <= empty:
                break
            turn += np.uint64(1)
            ranked = np.sort(mix(hashes + mix(np.array([turn]))))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """A bitmap with at least eight places per shingle, each telling whether an odd number of shingles falls there."""
    places = 1 << max(6, (8 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The same signature with fewer places."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def may_link(size: int, bits: np.ndarray, sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of several sets can overlap enough with one, judged by signatures of one width.

    Each place where two signatures differ takes a shingle that one set lacks,
    so the differing bits bound the overlap from above.
    """
    most = (size + sizes - np.bitwise_count(others ^ bits).sum(-1, dtype=np.int64)) // 2
    return 100 * most >= percent * (size + sizes - most)


def _describe(frames: Iterator[pd.DataFrame], shingle: int, percent: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = [shingle_set(text, shingle) for text in frame["text"]]
        yield pd.DataFrame({
            "doc_id": frame["doc_id"], "n_shingles": [len(s) for s in sets],
            "content": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "keys": [part_keys(s, percent).view(np.int64) for s in sets]})


def _sets(frames: Iterator[pd.DataFrame], shingle: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = [s for s in (shingle_set(text, shingle) for text in frame["text"]) if len(s)]
        yield pd.DataFrame({"content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "size": [len(s) for s in sets],
                            "bits": [signature(s).tobytes() for s in sets], "shingles": [s.tobytes() for s in sets]})


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the `pairs` of sets (a, b) that overlap enough: bit counts first, then the shingles themselves.

    One set may be the partner `b` of very many others.
    """
    def run(a: pd.Series, b: pd.Series, a_bits: pd.Series, b_bits: pd.Series) -> pd.Series:
        out = []
        for one, other, *bits in zip(a, b, a_bits, b_bits):
            x, y = (np.frombuffer(raw, np.uint64) for raw in (one, other))
            one_bits, other_bits = (np.frombuffer(raw, np.uint64) for raw in bits)
            words = min(len(one_bits), len(other_bits))
            if may_link(len(x), _folded(one_bits, words), np.array([len(y)]), _folded(other_bits, words)[None], percent)[0]:
                common = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * common >= percent * (len(x) + len(y) - common))
            else:
                out.append(False)
        return pd.Series(out, dtype=bool)

    ones = sets.select(F.col("content").alias("a"), "bits", "shingles")
    others = sets.select(F.col("content").alias("b"), F.col("bits").alias("b_bits"), F.col("shingles").alias("b_shingles"))
    both = lookup(pairs.join(ones, "a"), others, ["b"], "a")
    return both.filter(F.pandas_udf(run, "boolean")("shingles", "b_shingles", "bits", "b_bits")).select("a", "b")


def _open_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of sets with a common key that may link, but that the `groups` found so far keep apart.

    Of keys with the same members one is looked at. Its members in the group
    of the smallest are known to be connected, so only the others are compared
    with all, in tiles of about TILE by TILE members. With `nearest`, each of
    them is paired with the most similar one only.
    """
    named = members.join(groups, F.col("content") == F.col("node"), "left").select(
        "key", "content", F.coalesce("component", "content").alias("group"))
    keys = named.groupBy("key").agg(
        F.min("group").alias("main"), F.max("group").alias("last"), F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("content")).alias("x"), F.bit_xor(F.xxhash64("content", F.lit(1))).alias("y"))
    keys = keys.filter("main != last").groupBy("size", "x", "y").agg(F.min(F.struct("key", "main")).alias("k")).select("k.*", "size")
    rows = named.join(keys, "key").join(sets.select("content", F.col("size").alias("n"), "bits"), "content")
    rows = materialize(members.sparkSession, rows, "tiles")
    others = rows.filter("group != main").groupBy("key").agg(F.count("*").alias("others"))
    rows = rows.join(others, "key")

    def block(count: str):
        return F.pmod(F.xxhash64("content"), F.expr(f"{count} div {TILE} + 1"))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"{count} div {TILE}")))

    columns = ["content", "group", "n", "bits"]
    ones = rows.filter("group != main").select("key", block("others").alias("i"), every("size").alias("j"), *columns, F.lit(True).alias("one"))
    alls = rows.select("key", every("others").alias("i"), block("size").alias("j"), *columns, F.lit(False).alias("one"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for key, content, groups, sizes, signatures, one in frame.itertuples(index=False):
                words = min(map(len, signatures)) // 8
                bits = np.stack([_folded(np.frombuffer(raw, np.uint64), words) for raw in signatures])
                numbers = {group: i for i, group in enumerate(groups)}
                group = np.array([numbers[g] for g in groups])
                for i in np.flatnonzero(one):
                    near = np.flatnonzero(~one & (group != group[i]))
                    near = near[may_link(sizes[i], bits[i], sizes[near], bits[near], percent)]
                    if nearest and len(near) > 1:
                        near = near[[np.bitwise_count(bits[near] ^ bits[i]).sum(1, dtype=np.int64).argmin()]]
                    found += [(key, max(content[i], content[j]), min(content[i], content[j])) for j in near]
            yield pd.DataFrame(found, columns=["key", "a", "b"])

    tiles = ones.union(alls).groupBy("key", "i", "j").agg(F.collect_list(F.struct(*columns, "one")).alias("t"))  # of bounded size
    return materialize(members.sparkSession, tiles.select("key", *[f"t.{name}" for name in (*columns, "one")]).mapInPandas(
        run, "key long, a binary, b binary"), "pairs")


def similar_sets(docs: DataFrame, shingle: int = 3, percent: int = 90) -> DataFrame:
    """The group of every document under links between sets of word shingles that overlap by `percent` or more.

    The overlap is the size of the intersection over that of the union. Equal
    sets count as one. Different ones that can link have a key in common (see
    `part_keys`); each is first compared with the smallest set that it shares
    a key with, which gathers even very many near copies in one step. Keys
    whose sets are still apart are gone through in tiles of sets of similar
    size: signatures rule out most pairs, and the shingles decide the rest.
    Sets join their most similar ones as long as that connects groups, then
    all pairs between groups are tried. So no link between groups is missed,
    and no pairs within a group are listed.

    Returns `doc_id`, `n_shingles` (size of the set) and `component_id`, the
    smallest id that links lead to. A NULL, empty or blank text has no set and
    is linked with nothing. Repeated rows each keep a row; rows without an id
    take part but never name a group. An empty table gives no rows, and other
    columns are left out. `percent` is at least 80, or parts of sets would be
    too small to tell them apart.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent must lie between 80 and 100, not {percent}")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = materialize(spark, texts.mapInPandas(
        lambda frames: _describe(frames, shingle, percent),
        "doc_id long, n_shingles long, content binary, keys array<long>"), "shingle-sets")

    keyed = rows.filter("size(keys) > 0").groupBy("content").agg(F.first("keys").alias("keys"), F.min("doc_id").alias("doc_id"))
    keyed = keyed.select("content", "doc_id", F.explode("keys").alias("key")).repartition("key")
    number = F.xxhash64("content")
    shared = keyed.groupBy("key").agg(F.min(number).alias("least"), F.max(number).alias("most")).filter("least != most")
    members = materialize(spark, keyed.join(shared.select("key"), "key"), "shared-keys")

    within, _ = split_by_ids(texts, members.select("doc_id"))
    sets = within.union(texts.filter("doc_id is null")).mapInPandas(
        lambda frames: _sets(frames, shingle), "content binary, size long, bits binary, shingles binary")
    sets = materialize(spark, sets.join(members.select("content").distinct(), "content", "left_semi").dropDuplicates(["content"]),
                       "shingle-sets")

    firsts = members.groupBy("key").agg(F.min("content").alias("first"))
    pairs = members.join(firsts, "key").groupBy(F.col("content").alias("a")).agg(F.min("first").alias("b")).filter("a != b")
    links = materialize(spark, _linked(materialize(spark, pairs, "pairs"), sets, percent), "links")
    groups, nearest = components(links), True
    while True:
        pairs = _open_pairs(members, groups, sets, percent, nearest)
        found = materialize(spark, _linked(pairs.select("a", "b").distinct(), sets, percent), "links")
        # Groups only grow, so keys without such a pair will never have one.
        members = members.join(pairs.select("key").distinct(), "key", "left_semi")
        if not found.isEmpty():
            links = links.union(found)
            groups = components(links)
        elif nearest:
            nearest = False
            continue
        if not nearest:
            break

    named = rows.filter("content is not null").groupBy("content").agg(F.min("doc_id").alias("first")).join(
        groups, F.col("content") == F.col("node"), "left").select("content", "first", F.coalesce("component", "content").alias("group"))
    first = named.groupBy("group").agg(F.min("first").alias("component_id"))
    names = named.join(first, "group").select("content", "component_id")
    return rows.join(names, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
