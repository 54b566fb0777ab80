"""A Katz backoff bigram model over a whole corpus, and the probability that it gives each text.

Neither the model nor the texts fit one machine, and a row per word would move
many times the corpus. So texts are gathered into blocks. A block asks for the
counts of its distinct words and pairs in arrays, one for each bucket of keys.
A bucket adds up what all blocks bring, and its answers keep the order of the
questions. Backoff weights are summed and applied in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.llm.text import MIX, hash_words, mix
from skysift.plans.common import materialize

#: Counts up to this are discounted by Good-Turing.
LARGEST = 5
#: Tokens in a block, and bytes of text to a bucket of keys; both bound a task's memory.
BLOCK = 2_000_000
BUCKET_BYTES = 20_000_000
#: The least share of each context that is left to words not seen after it. Without it, a context that text repeats
#: often leaves them next to nothing, and texts that go on otherwise score far below single words.
LEFT = 0.05
#: The token at each text's end, which is also what its first word follows.
END = np.uint64(1)
_DOCS = np.dtype([("doc_id", "<i8"), ("known_id", "?"), ("train", "?"), ("length", "<i8")])
_RESULT = np.dtype([("doc_id", "<i8"), ("known_id", "?"), ("train", "?"), ("n_tokens", "<i8"), ("n_known", "<i8"),
                    ("base_score", "<f8"), ("score", "<f8")])


def _pack(values: np.ndarray) -> bytes:
    """Compressed with equal bytes of all values side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for about BLOCK tokens of text: its documents, distinct words and tokens."""
    number = TaskContext.get().partitionId() << 33
    docs, tokens, size = [], [], 0

    def block() -> pd.DataFrame:
        words, places, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which compress well
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        return pd.DataFrame({"block": [number], "docs": [np.array(docs, _DOCS).tobytes()],
                             "words": [words[order].tobytes()], "tokens": [_pack(rank[places])]})

    for frame in frames:
        for doc, train, text in zip(frame["doc_id"], frame["train"], frame["text"]):
            words = hash_words((text or "").encode("utf-8", "replace").lower().split())
            tokens.append(np.append(words, END))
            known = not pd.isna(doc)
            docs.append((int(doc) if known else 0, known, bool(train), len(words) + 1))
            size += len(words) + 1
            if size >= BLOCK:
                yield block()
                number, docs, tokens, size = number + 1, [], [], 0
    if docs:
        yield block()


@dataclass
class _Block:
    """A block's tokens as numbers of its words, and its distinct pairs of neighbours."""
    docs: np.ndarray
    words: np.ndarray
    tokens: np.ndarray
    before: np.ndarray
    after: np.ndarray
    pair: np.ndarray

    @classmethod
    def read(cls, row) -> _Block:
        docs, words = np.frombuffer(row.docs, _DOCS), np.frombuffer(row.words, np.uint64)
        tokens = _unpack(row.tokens, np.uint32).astype(np.int64)
        previous = np.roll(tokens, 1)  # a text's first word follows the end of the one before
        pairs, pair = np.unique(previous * len(words) + tokens, return_inverse=True)
        return cls(docs, words, tokens, pairs // len(words), pairs % len(words), pair)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Exact hashes of the words, and hashes of the pairs."""
        return self.words, mix(self.words[self.before] * MIX + self.words[self.after])


def _deal(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by bucket, ascending in each, and where each bucket begins in it."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    return np.lexsort((keys, bucket)), np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])


def _questions(buckets: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                block = _Block.read(row)
                train = np.repeat(block.docs["train"], block.docs["length"])
                out = []
                for kind, (keys, own) in enumerate(zip(block.keys(), (block.tokens, block.pair))):
                    counts = np.bincount(own[train], minlength=len(keys)).astype(np.uint32)
                    order, cuts = _deal(keys, buckets)
                    for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        if b > a:
                            steps = np.diff(keys[order[a:b]], prepend=np.uint64(0))  # smaller than the keys
                            out.append((kind, bucket, row.block, _pack(steps), _pack(counts[order[a:b]])))
                yield pd.DataFrame(out, columns=["kind", "bucket", "block", "keys", "counts"])
    return run


def _answers(asked: pd.DataFrame) -> pd.DataFrame:
    """The corpus counts of all keys of one bucket, for each block in the order of its questions.

    The lowest bit marks the first block that has the key, so that sums over
    distinct pairs count each once. `tally` has how many keys occur 1, 2, ...
    LARGEST + 1 times, then the number of keys that occur and their total.
    """
    asked = asked.sort_values("block")
    kind = int(asked["kind"].iloc[0])
    keys = np.concatenate([np.cumsum(_unpack(steps, np.uint64)) for steps in asked["keys"]])
    counts = [_unpack(c, np.uint32) for c in asked["counts"]]
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts)).astype(np.int64)
    answers = totals[place] << 1
    answers[first] |= 1
    tally = [*np.bincount(np.minimum(totals, LARGEST + 2), minlength=LARGEST + 3)[1:LARGEST + 2],
             np.count_nonzero(totals), totals.sum()]
    cuts = np.cumsum([len(c) for c in counts])[:-1]
    return pd.DataFrame({"kind": kind, "bucket": asked["bucket"].to_numpy(), "block": asked["block"].to_numpy(),
                         "counts": [_pack(part) for part in np.split(answers, cuts)],
                         "tally": [list(map(int, tally))] + [None] * (len(asked) - 1)})


def discounts(tally: list[int]) -> np.ndarray:
    """Factors for counts 0 to LARGEST + 1 (which stands for all above): Katz's form of Good-Turing.

    Where the corpus has too few rare keys for that, the same absolute amount
    is taken from each count.
    """
    n = np.array([0, *tally[:LARGEST + 1]], float)
    r = np.arange(1, LARGEST + 1)
    with np.errstate(all="ignore"):
        shared = (LARGEST + 1) * n[LARGEST + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - shared) / (1 - shared)
    if not (np.isfinite(kept).all() and (kept > 0).all() and (kept < 1).all()):
        amount = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        kept = (r - amount) / r
    return np.array([0, *kept, 1])


@dataclass
class _Model:
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    total: int
    distinct: int
    unknown: float

    @classmethod
    def fit(cls, words: list[int], pairs: list[int]) -> _Model:
        kept, total = discounts(words), words[-1]
        r = np.arange(1, LARGEST + 1)
        freed = float((np.array(words[:LARGEST]) * r * (1 - kept[1:-1])).sum())
        # All unknown words share what the discounts free, and half a count, so their share is never zero.
        return cls(kept, discounts(pairs), total, words[-2], (freed + 0.5) / (total + 0.5))

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words by their counts; they and the unknown word's add up to one."""
        known = self.word_discounts[np.minimum(counts, LARGEST + 1)] * counts / (self.total + 0.5)
        return np.where(counts > 0, known, self.unknown)

    def pair(self, counts: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Discounted probabilities of seen pairs; those of a first word add up to 1 - LEFT at most."""
        return (1 - LEFT) * self.pair_discounts[np.minimum(counts, LARGEST + 1)] * counts / np.maximum(before, 1)


def _scores(model: _Model, buckets: int):
    """Scores a block's texts as far as its counts allow, and asks for the backoff weights that are missing."""
    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in blocks.itertuples():
            block = _Block.read(row)
            counts, first = [], []
            for kind, keys in enumerate(block.keys()):
                own = answers[answers["kind"] == kind].sort_values("bucket")
                found = np.empty(len(keys), np.int64)
                found[_deal(keys, buckets)[0]] = np.concatenate([_unpack(c, np.int64) for c in own["counts"]])
                counts.append(found >> 1)
                first.append((found & 1).astype(bool))
            words, pairs = counts
            single = model.word(words)
            joint = model.pair(pairs, words[block.before])
            seen = pairs > 0
            with np.errstate(divide="ignore"):
                logs = np.log10(np.where(seen, joint, single[block.after]))
            base = np.log10((words + 0.5) / (model.total + 0.5 * (model.distinct + 1)))
            starts = np.cumsum(block.docs["length"]) - block.docs["length"]
            sums = [np.add.reduceat(values, starts) for values in (
                (words[block.tokens] > 0).astype(np.int64), base[block.tokens], logs[block.pair])]
            result = np.empty(len(starts), _RESULT)
            for name, values in zip(_RESULT.names, (*(block.docs[name] for name in _DOCS.names), *sums)):
                result[name] = values
            out.append((int(row.block % buckets), row.block, result.tobytes(), *[None] * 5))

            mine = seen & first[1]
            taken = np.bincount(block.before[mine], joint[mine], len(words))
            lower = np.bincount(block.before[mine], single[block.after[mine]], len(words))
            lacking = np.flatnonzero((~seen & (words[block.before] > 0))[block.pair])
            contexts = block.before[block.pair[lacking]]
            texts = np.searchsorted(starts, lacking, side="right") - 1
            wanted = np.flatnonzero((taken > 0) | (np.bincount(contexts, minlength=len(words)) > 0))
            order, cuts = _deal(block.words[wanted], buckets)
            place = np.empty(len(words), np.int64)
            place[wanted[order]] = np.arange(len(order))
            asks = np.argsort(place[contexts], kind="stable")
            uses, texts = place[contexts[asks]], texts[asks]
            limits = np.searchsorted(uses, cuts)
            for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    own, use = wanted[order[a:b]], slice(limits[bucket], limits[bucket + 1])
                    out.append((bucket, row.block, None, block.words[own].tobytes(), _pack(taken[own]), _pack(lower[own]),
                                _pack((uses[use] - a).astype(np.uint32)), _pack(texts[use].astype(np.uint32))))
        return pd.DataFrame(out, columns=["bucket", "block", "result", "keys", "taken", "lower", "uses", "texts"])
    return run


def _weights(asked: pd.DataFrame) -> pd.DataFrame:
    """Adds up each context's backoff weight, and for each block what it adds to the texts that need it."""
    out = [(row.block, row.result, None, None) for row in asked[asked["result"].notna()].itertuples()]
    asked = asked[asked["keys"].notna()]
    if len(asked):
        keys = [np.frombuffer(k, np.uint64) for k in asked["keys"]]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        taken, lower = (np.bincount(place, np.concatenate([_unpack(v, np.float64) for v in asked[name]]))
                        for name in ("taken", "lower"))
        weights = np.log10((1 - taken) / (1 - lower))
        at = 0
        for own, row in zip(keys, asked.itertuples()):
            uses = _unpack(row.uses, np.uint32)
            if len(uses):
                texts, which = np.unique(_unpack(row.texts, np.uint32), return_inverse=True)
                more = np.bincount(which, weights[place[at:at + len(own)][uses]])
                out.append((row.block, None, _pack(texts), _pack(more)))
            at += len(own)
    return pd.DataFrame(out, columns=["block", "result", "texts", "more"])


def _totals(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for each text of a block."""
    result = np.frombuffer(parts["result"].dropna().iloc[0], _RESULT).copy()
    for texts, more in parts[["texts", "more"]].dropna().itertuples(index=False):
        result["score"][_unpack(texts, np.uint32)] += _unpack(more, np.float64)
    table = pd.DataFrame(result).astype({"doc_id": "Int64"})
    table.loc[~table["known_id"], "doc_id"] = pd.NA
    return table.drop(columns="known_id")


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """The log10 probability of every whole text under a model learned from the texts where `train` is true.

    Tokens are words, with A-Z in lower case, and one end per text. A pair
    seen in training has its discounted share; else the second word's own
    probability counts, times a weight that makes each context's
    probabilities add up to one. Unknown words share one probability.

    Returns `doc_id`, `train`, `n_tokens`, `n_known` (tokens that training
    has), `train_tokens`, `base_score` (the text's log10 probability by
    single words with half a count added to each) and `score`. A NULL text
    counts as empty, rows that repeat are scored each, and nothing learned
    leaves one unknown word of probability one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(train, F.lit(False)).alias("train"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    blocks = materialize(spark, texts.mapInPandas(_blocks, "block long, docs binary, words binary, tokens binary"), "blocks")
    answers = (blocks.mapInPandas(_questions(buckets), "kind int, bucket int, block long, keys binary, counts binary")
               .groupBy("kind", "bucket").applyInPandas(
                   _answers, "kind int, bucket int, block long, counts binary, tally array<long>"))
    answers = materialize(spark, answers, "counts")
    tallies = [[0] * (LARGEST + 3), [0] * (LARGEST + 3)]
    for row in answers.filter("tally is not null").select("kind", "tally").collect():  # one row for each bucket
        tallies[row["kind"]] = [a + b for a, b in zip(tallies[row["kind"]], row["tally"])]
    model = _Model.fit(*tallies)
    parts = blocks.groupBy("block").cogroup(answers.drop("tally").groupBy("block")).applyInPandas(
        _scores(model, buckets), "bucket int, block long, result binary, keys binary, taken binary, lower binary, "
        "uses binary, texts binary")
    scored = parts.groupBy("bucket").applyInPandas(_weights, "block long, result binary, texts binary, more binary").groupBy(
        "block").applyInPandas(_totals, "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(model.total).cast("long"))
