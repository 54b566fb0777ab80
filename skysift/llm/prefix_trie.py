"""The trie of all beginnings that conversations share, with what storing each only once would save."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.llm.spread import lookup, numbered
from skysift.llm.text import MIX, mix
from skysift.plans.common import materialize

#: Turns of a conversation that are handled together; longer ones are several segments. A power of two.
SEGMENT = 256


def above(values: np.ndarray, start: np.ndarray, combine: Callable) -> np.ndarray:
    """For each place of each row, the row's `start` combined with all values before it.

    Every row, a power of two long, is cut at half its length. What the first
    half comes to is the start of the second; then both halves go on side by
    side in the same way, until single places are left.
    """
    width = values.shape[1]
    if width == 1:
        return start[:, None]
    halves = values.reshape(-1, 2, width // 2)
    cut = halves[:, 0]
    while cut.shape[1] > 1:
        cut = combine(cut[:, ::2], cut[:, 1::2])
    starts = np.stack([start, combine(start, cut[:, 0])], 1)
    return above(halves.reshape(-1, width // 2), starts.reshape(-1), combine).reshape(values.shape)


def _name(before: np.ndarray, turn: np.ndarray) -> np.ndarray:
    return mix(before * MIX + turn)


def _padded(lists: pd.Series, places: pd.Series, kind: type) -> np.ndarray:
    """Lists of values as rows of equal length, a power of two, with each value at its place."""
    width = 1 << max(0, int(max((p[-1] for p in places if len(p)), default=0))).bit_length()
    out = np.zeros((len(lists), width), kind)
    for row, values, at in zip(out, lists, places):
        row[at] = np.asarray(values).astype(kind)
    return out


def _name_prefixes(frames: Iterator[pd.DataFrame], segment: int) -> Iterator[pd.DataFrame]:
    """One row per segment: two names for the beginning that ends with each turn, and for the one before it."""
    for frame in frames:
        columns = {"conv_id": frame["conv_id"], "segment": frame["segment"], "last": frame["last"], "sizes": frame["sizes"]}
        counts = [len(sizes) for sizes in frame["sizes"]]
        for name in "ab":
            places = frame["sizes"].map(lambda sizes: np.arange(len(sizes)))
            turns = _padded(frame[name], places, np.int64).view(np.uint64)
            root, end = (frame[f"{part}_{name}"].to_numpy(np.int64).view(np.uint64) for part in ("root", "end"))
            before = above(turns, root, _name)
            names = _name(before, turns)
            before[:, 1:] = names[:, :-1]
            if names.shape[1] == segment:
                names[:, -1] = end
            columns[name] = [row[:n].view(np.int64) for row, n in zip(names, counts)]
            columns[f"parent_{name}"] = [row[:n].view(np.int64) for row, n in zip(before, counts)]
        yield pd.DataFrame(columns)


def _graft(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each beginning in a segment, what the conversation's own nodes from there on come to."""
    for frame in frames:
        columns = {"a": frame["a"], "b": frame["b"]}
        for name in ("saved", "leaves"):
            places = frame["places"].map(lambda at: np.asarray(at, np.int64))
            width = max(map(len, frame["a"]))
            own = np.zeros((len(frame), 1 << (width - 1).bit_length()), np.int64)
            for row, values, at in zip(own, frame[name], places):
                row[at] = values
            later = above(own[:, ::-1], frame[f"{name}_after"].to_numpy(np.int64), np.add)[:, ::-1]
            columns[name] = [row[:len(a)] for row, a in zip(own + later, frame["a"])]
        yield pd.DataFrame(columns)


def _join_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.groupby(["a", "b"], sort=False)["conv_id"].agg(
            first="first", ids=lambda ids: ",".join(map(str, ids))).reset_index()


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of each node's lists of ids, which come in order, one part at a time."""
    node, digest = None, None
    for frame in frames:
        done = []
        for a, b, ids in zip(frame["a"], frame["b"], frame["ids"]):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _prefixes(turns: DataFrame, segment: int) -> DataFrame:
    """The names of all beginnings of every conversation, one row per segment."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    places = numbered(turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text")),
                      "conv_id", [F.col("turn"), F.col("role"), F.col("text")],
                      [F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b"),
                       F.octet_length("text").cast("long").alias("size")])
    segments = places.groupBy("conv_id", F.expr(f"at div {segment}").alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("at", "a", "b", "size"))).alias("turns"),
        F.bit_xor(F.xxhash64("at", "a", "b")).alias("x_a"), F.bit_xor(F.xxhash64("b", "a", "at")).alias("x_b"))
    order = Window.partitionBy("conv_id").orderBy("segment")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = segments.select("*", *[F.bit_xor(f"x_{name}").over(so_far).alias(f"end_{name}") for name in "ab"],
                           F.lead("segment").over(order).isNull().alias("last"))
    rooted = ends.select("conv_id", "segment", "last", "turns.a", "turns.b", F.col("turns.size").alias("sizes"), "end_a", "end_b",
                         *[F.col(f"end_{name}").bitwiseXOR(F.col(f"x_{name}")).alias(f"root_{name}") for name in "ab"])
    return materialize(turns.sparkSession, rooted.mapInPandas(
        lambda frames: _name_prefixes(frames, segment), "conv_id long, segment long, last boolean, sizes array<long>, a array<long>, b array<long>, "
                        "parent_a array<long>, parent_b array<long>"), "prefixes")


def _totals(prefixes: DataFrame, nodes: DataFrame, segment: int) -> DataFrame:
    """Per node, the tokens saved and the leaves in its whole subtree.

    A node's own figures belong to its smallest member, so each is counted
    once. A conversation adds them up from its end, and every beginning that
    it takes part in gets what lies at or beyond it.
    """
    own = nodes.filter("depth > 0 and (saved > 0 or leaves > 0)").select(
        "conv_id", (F.col("depth") - 1).alias("at"), "saved", "leaves").groupBy(
        "conv_id", F.expr(f"at div {segment}").alias("segment")).agg(
        F.collect_list(F.struct((F.col("at") % segment).alias("at"), "saved", "leaves")).alias("own"),
        F.sum("saved").alias("sum_saved"), F.sum("leaves").alias("sum_leaves"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, -1)
    empty = F.array().cast("array<long>")
    joined = prefixes.select("conv_id", "segment", "a", "b").join(own, ["conv_id", "segment"], "left").select(
        "a", "b", *[F.coalesce(F.col(f"own.{field}"), empty).alias(name) for field, name in (
            ("at", "places"), ("saved", "saved"), ("leaves", "leaves"))],
        *[F.coalesce(F.sum(f"sum_{name}").over(later), F.lit(0)).alias(f"{name}_after") for name in ("saved", "leaves")])
    parts = joined.filter("size(places) > 0 or saved_after > 0 or leaves_after > 0").mapInPandas(
        _graft, "a array<long>, b array<long>, saved array<long>, leaves array<long>")
    return parts.select(F.inline(F.arrays_zip("a", "b", "saved", "leaves"))).groupBy("a", "b").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, segment: int = SEGMENT) -> DataFrame:
    """One row for every distinct beginning of a conversation: the nodes of a trie whose root is the empty beginning.

    `turns` has `conv_id`, `turn`, `role` and `text`. Conversations are ordered
    by turn, NULL first; equal turns by role, then text. NULL roles and texts
    are empty. `conversations` may name further `conv_id`s that have no turn.
    Turns without a `conv_id` are left out; turns that repeat each count;
    without any conversation there are no rows. Long conversations are handled
    in pieces of `segment` turns, a power of two.

    Every beginning gets a name of 128 bits. Sequences are cut at half their
    depth, the cut beginnings are named, and the parts above and below the cuts
    are named side by side in the same way. Equal names are one node. Totals of
    the lower parts are then grafted onto the nodes above them, cut by cut.

    Returns per node: `conv_id`, the smallest conversation that begins so;
    `depth` in turns; `parent_conv_id`, that of the node one turn shorter (NULL
    for the root); `n_convs` that begin so; `n_children`; `n_leaves`, nodes
    without children in its subtree; `saved_tokens`, the bytes of text that
    storing each node of its subtree once would save; and `ends_sha256`, a
    digest of the ids, in order, of the conversations that end there.
    """
    spark = turns.sparkSession
    prefixes = _prefixes(turns, segment)
    ids = turns.select("conv_id")
    ids = (ids.union(conversations.select("conv_id")) if conversations else ids).filter("conv_id is not null").distinct()

    steps = prefixes.select("conv_id", F.col("segment") * segment + 1, F.arrays_zip("a", "b", "parent_a", "parent_b", "sizes")).toDF(
        "conv_id", "from", "steps").select("conv_id", "from", F.posexplode("steps").alias("i", "s")).select(
        "conv_id", (F.col("from") + F.col("i")).alias("depth"), "s.*")
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    roots = ids.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("parent_a"), none.alias("parent_b"),
                       zero.alias("sizes"))
    nodes = steps.union(roots).groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(name).alias(name) for name in ("depth", "parent_a", "parent_b", "sizes")])
    nodes = materialize(spark, nodes, "trie-nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(spark, nodes.join(children, ["a", "b"], "left").select(
        "a", "b", "conv_id", "n_convs", "depth", "parent_a", "parent_b", F.coalesce("n_children", zero).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("sizes")).alias("saved"), F.col("n_children").isNull().cast("long").alias("leaves")), "trie-nodes")

    root = nodes.groupBy().agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")).filter("n_leaves > 0")
    totals = _totals(prefixes, nodes, segment).union(root.select(zero, zero, "saved_tokens", "n_leaves"))

    last = prefixes.filter("last").select("conv_id", F.element_at("a", -1).alias("a"), F.element_at("b", -1).alias("b"))
    ends = last.union(ids.join(last, "conv_id", "left_anti").select("conv_id", zero, zero))
    digests = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInPandas(
        _join_ids, "a long, b long, first long, ids string").repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInPandas(
        _digest, "a long, b long, ends_sha256 string")

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    inner = lookup(nodes.filter("depth > 0"), parents, ["parent_a", "parent_b"], "a")
    every = inner.unionByName(nodes.filter("depth = 0").withColumn("parent_conv_id", none))
    return every.join(totals, ["a", "b"]).join(digests, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
